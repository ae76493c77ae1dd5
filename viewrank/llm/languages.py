"""Language identification by the nearest centroid of TF-IDF n-gram vectors.

A text becomes a vector of character n-gram weights (damped counts times inverse
document frequency, scaled to length 1). Each language has several centroids, found
by clustering its texts. A text gets the language of the centroid with the highest
cosine; if even that is below the distance seen in training, it is `rejected`.

A null text, or one without a letter, has the language "und" and score 0. Repeated
rows each get their result. Without labelled rows, every text is "und".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.arrays import LETTER_BYTES, joined_bytes, ngram_buckets, slices
from viewrank.llm.samples import labelled_sample
from viewrank.llm.toxicity import fold_of

NGRAMS = (2, 3)
BUCKET_BITS = 12
CENTROIDS = 4
UNKNOWN = "und"

# Bounds of the training sample: labelled rows of each language, and characters read of a text.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000

_ASCII_LETTER = re.compile("[A-Za-z]")


def has_letter(text: str | None) -> bool:
    return bool(text) and (_ASCII_LETTER.search(text) is not None or any(c.isalpha() for c in text))


def term_weights(texts: list[bytes]) -> np.ndarray:
    """Damped n-gram counts: one row a text, one column a bucket."""
    data, starts = joined_bytes(texts)
    counts = np.zeros(len(texts) << BUCKET_BITS)
    for at, buckets in ngram_buckets(LETTER_BYTES[data], NGRAMS, BUCKET_BITS):
        owner = np.clip(np.searchsorted(starts, at + 1, "right") - 1, 0, len(texts) - 1)
        counts += np.bincount((owner << BUCKET_BITS) + buckets, minlength=len(counts))
    return np.log1p(counts).reshape(len(texts), -1).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    owner: np.ndarray
    idf: np.ndarray
    nearest: float

    def closeness(self, texts: list[bytes]) -> np.ndarray:
        """Highest cosine of each text with the centroids of each language."""
        near = unit(term_weights(texts) * self.idf) @ self.centroids.T
        return np.stack([near[:, self.owner == k].max(1) for k in range(len(self.languages))], 1)


def clusters(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors under the cosine, scaled to length 1."""
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(1)
        centres = unit(np.stack([rows[nearest == j].mean(0) if (nearest == j).any() else centres[j] for j in range(len(centres))]))
    return centres


def train(rows: list[tuple[bytes, str]], seed: int = 7) -> LanguageModel | None:
    """Centroids of each language, and the cosine that all but one in a thousand training texts reach."""
    rows = [(text, lang) for text, lang in rows if has_letter(text.decode())]
    if not rows:
        return None
    weights = np.concatenate([term_weights([t for t, _ in rows[k : k + 200]]) for k in range(0, len(rows), 200)])
    idf = np.log((1 + len(rows)) / (1 + (weights > 0).sum(0))).astype(np.float32) + 0.1
    vectors = unit(weights * idf)
    languages = sorted({lang for _, lang in rows})
    index = np.array([languages.index(lang) for _, lang in rows])
    rng = np.random.default_rng(seed)
    found = [clusters(vectors[index == k], CENTROIDS, rng) for k in range(len(languages))]
    centroids = np.concatenate(found)
    owner = np.repeat(np.arange(len(languages)), [len(f) for f in found])
    nearest = float(np.quantile((vectors @ centroids.T).max(1), 0.001))
    return LanguageModel(languages, centroids, owner, idf, nearest)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every text.

    The score is the best language's share when cosines compete in a softmax.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                texts = part["text"].to_pylist()
                known = np.array([model is not None and has_letter(t) for t in texts])
                best, score, far = [UNKNOWN] * len(texts), np.zeros(len(texts)), ~known
                if known.any():
                    near = model.closeness([(t or "").encode() for t in texts])
                    share = np.exp(20 * (near - near.max(1, keepdims=True)))
                    score = np.where(known, 1 / share.sum(1), 0.0)
                    best = [model.languages[k] if ok else UNKNOWN for k, ok in zip(near.argmax(1), known)]
                    far = ~known | (near.max(1) < model.nearest)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(far)],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, base: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Language of all documents under `base`, learned without the held-out ones (fold 1 of 3).

    The model learns from at most `sample_rows` documents of each language, however rare
    it is. The driver holds them: 16 KB each, and their texts.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet")
    learn = docs.where((fold_of("doc_id", 3) != 1) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    texts = learn.select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    sample = labelled_sample(texts, learn, "lang", sample_rows)
    found = identify_languages(docs, train(sample))
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
