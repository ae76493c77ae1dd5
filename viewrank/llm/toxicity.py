"""Toxicity scores from a bag of subword embeddings and a linear softmax.

A text is read in passages of three words. The words of a passage and their character
n-grams have learned vectors; their mean goes into a linear softmax with the two classes
"clean" and "toxic". Vectors and softmax are trained jointly. Misspelled words
share most n-grams with the right ones and so get similar vectors. A text is as
toxic as its worst passage, however long it is: while training, only the passage
of a toxic text that scores highest counts as toxic. At last, a logistic curve
over the margins of the three worst passages turns them into a probability. The
sample has as many rows of each class as its bound allows; in the curve, a row
counts for all labelled rows that it stands for, so scores keep to the true shares.

A null or empty text, or one without words, has the score of a passage without
n-grams. Repeated rows each get their score. If no labelled rows exist, or only
rows of one class, every text gets the share of toxic rows (0 without rows).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.arrays import WORD_BYTES, joined_bytes, ngram_buckets, slices, span_hashes, word_spans
from viewrank.llm.samples import labelled_sample

NGRAMS = (4, 6)
BUCKET_BITS = 17
DIMENSIONS = 8
PASSAGE_WORDS = 3
WORST_PASSAGES = 3
TOXIC_FROM = 0.3

# Bounds of the training sample: labelled rows of each class, characters of a text, and characters of a class.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 20_000
SAMPLE_CLASS_CHARS = 4_000_000

# Text that is expanded into n-grams at once, and passages whose n-grams are summed at once while training.
_SLICE_BYTES = 1 << 19
_SLICE_PASSAGES = 1 << 16


@dataclass
class ToxicityModel:
    """Margin of each n-gram bucket (its vector through the softmax), and the curve from margins to probabilities."""

    margins: np.ndarray
    bias: float
    slopes: np.ndarray
    offset: float

    def worst_passages(self, texts: list[bytes | None]) -> np.ndarray:
        """The highest passage margins of each text, falling; one column for each of WORST_PASSAGES."""
        data, starts = joined_bytes(texts)
        folded = WORD_BYTES[data]
        total, count = np.zeros(len(folded) + 1), np.zeros(len(folded) + 1)
        for at, buckets in subwords(folded):
            total[at + 1] += self.margins[buckets]
            count[at + 1] += 1
        np.cumsum(total, out=total)
        np.cumsum(count, out=count)
        cuts, texts_of = passages(folded, starts)
        means = np.diff(total[cuts]) / np.maximum(np.diff(count[cuts]), 1) + self.bias
        worst = np.full((len(texts), WORST_PASSAGES), self.bias)
        order = np.lexsort((-means, texts_of))
        owner = texts_of[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        top = (owner >= 0) & (rank < WORST_PASSAGES)
        worst[owner[top], rank[top]] = means[order][top]
        return worst

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worst_passages(texts) @ self.slopes + self.offset, -30, 30)))


def subwords(folded: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and buckets of all words and of their n-grams."""
    first, last, _ = word_spans(folded, np.zeros(1, np.int64))
    yield first, (span_hashes(folded, first, last) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    yield from ngram_buckets(folded, NGRAMS, BUCKET_BITS)


def passages(folded: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where passages start (one more at the end), and the text of each passage (-1: before the first)."""
    first, _, bounds = word_spans(folded, starts)
    counts = np.diff(bounds)
    place = np.arange(len(first)) - np.repeat(bounds[:-1], counts)
    begins = place % PASSAGE_WORDS == 0
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.concatenate(([0], first[begins] - 1, [len(folded)])), np.concatenate(([-1], owner[begins]))


def _slices(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in parts of bounded size, each with the number of its first text."""
    part = np.cumsum([len(t) for t in texts]) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return ((a, texts[a:b]) for a, b in zip(cuts, cuts[1:]))


def _training_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all passages, passage by passage, where each passage starts, and the text of each."""
    buckets, cuts, owners, done = [], [], [], 0
    for begin, part in _slices(texts):
        data, starts = joined_bytes(part)
        folded = WORD_BYTES[data]
        edges, owner = passages(folded, starts)
        found = [*subwords(folded)]
        at = np.concatenate([a for a, _ in found]).astype(np.int32)
        order = np.argsort(at, kind="stable")
        buckets.append(np.concatenate([b.astype(np.int32) for _, b in found])[order])
        cuts.append(np.searchsorted(at[order], edges[:-1]) + done)
        owners.append(np.where(owner < 0, -1, owner + begin))
        done += len(at)
    return np.concatenate(buckets), np.concatenate([*cuts, [done]]), np.concatenate(owners)


def _passage_margins(each: np.ndarray, buckets: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The mean margin of the n-grams of each passage."""
    margin = np.zeros(len(cuts) - 1)
    for k in range(0, len(margin), _SLICE_PASSAGES):
        edges = cuts[k : k + _SLICE_PASSAGES + 1]
        sums = np.concatenate(([0.0], np.cumsum(each[buckets[edges[0] : edges[-1]]])))
        margin[k : k + _SLICE_PASSAGES] = np.diff(sums[edges - edges[0]]) / np.maximum(np.diff(edges), 1)
    return margin


def train(rows: list[tuple[bytes, int]], rounds: int = 8, rate: float = 0.5, seed: int = 7, totals: dict[int, int] | None = None) -> ToxicityModel:
    """Fit n-gram vectors, softmax and curve on (text, label) rows; label 1 is toxic.

    `totals` has the number of rows of each label that the given ones were drawn from.
    """
    labels = np.array([int(y) for _, y in rows], np.int64)
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 0.0, np.zeros(WORST_PASSAGES), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    rng = np.random.default_rng(seed)
    drawn = np.bincount(labels, minlength=2)
    copies = 8 * max(1, int(drawn[0] // drawn[1]))  # of a toxic text's worst passage, as clean passages far outnumber them
    buckets, cuts, owner = _training_rows([text for text, _ in rows])
    known = np.flatnonzero((owner >= 0) & (np.diff(cuts) > 0))
    is_toxic = labels[owner] == 1

    vectors = rng.normal(0, 0.1, (DIMENSIONS, 1 << BUCKET_BITS))
    weights = rng.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    seen_v, seen_w, seen_b = np.full(vectors.shape, 1e-8), np.full(weights.shape, 1e-8), np.full(2, 1e-8)

    def step(value: np.ndarray, seen: np.ndarray, slope: np.ndarray) -> None:
        seen += slope**2
        value -= rate * slope / np.sqrt(seen)

    margin = np.zeros(len(owner))
    for turn in range(rounds):
        chosen = known
        if turn:
            ranked = known[np.lexsort((-margin[known], owner[known]))]
            best = ranked[np.unique(owner[ranked], return_index=True)[1]]
            chosen = np.concatenate([known[~is_toxic[known]], np.repeat(best[is_toxic[best]], copies)])
        rng.shuffle(chosen := chosen.copy())
        for part in np.array_split(chosen, max(1, len(chosen) // 2000)):
            sizes = cuts[part + 1] - cuts[part]
            row = np.repeat(np.arange(len(part)), sizes)
            ids = buckets[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(cuts[part], sizes)]
            mean = np.stack([np.bincount(row, v[ids], len(part)) for v in vectors], 1) / sizes[:, None]
            logits = mean @ weights + bias
            chance = np.exp(logits - logits.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(part)), is_toxic[part].astype(int)] -= 1
            back = (chance @ weights.T) / sizes[:, None]
            step(weights, seen_w, mean.T @ chance)
            step(bias, seen_b, chance.sum(0))
            for v, seen, slope in zip(vectors, seen_v, back.T):
                step(v, seen, np.bincount(ids, slope[row], len(v)))
        each = (weights[:, 1] - weights[:, 0]) @ vectors
        margin = _passage_margins(each, buckets, cuts)
    model = ToxicityModel(each.astype(np.float32), float(bias[1] - bias[0]), np.zeros(WORST_PASSAGES), 0.0)
    worst = np.concatenate([model.worst_passages(part) for _, part in _slices([text for text, _ in rows])])
    stands_for = np.array([max(1.0, (totals or {}).get(k, 0) / drawn[k]) for k in (0, 1)])
    model.slopes, model.offset = logistic_curve(worst, labels, stands_for[labels])
    return model


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes (one a column, not negative) and offset of the logistic curve that fits weighted 0/1 labels best, by damped Newton steps."""
    centre = np.average(x, 0, weight)
    spread = np.sqrt(np.average((x - centre) ** 2, 0, weight)) + 1e-9
    z = np.column_stack([(x - centre) / spread, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        grown = (z * (weight * p * (1 - p))[:, None]).T @ z + np.eye(len(w))
        w -= np.clip(np.linalg.solve(grown, z.T @ (weight * (p - y)) + w), -2, 2)
        w[:-1] = np.maximum(w[:-1], 0)
    slopes = w[:-1] / spread
    return slopes, float(w[-1] - slopes @ centre)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from the threshold on) of every text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE_BYTES):
            score = model.scores(batch["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, predicted int")


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """The documents whose score is below the threshold, with their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_SLICE_BYTES):
            yield batch.filter(pa.array(model.scores(batch["text"].cast(pa.binary()).to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from=None, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most `sample_rows` labelled documents of each class for which the condition `learn_from` on doc_id holds."""
    marks = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull())
    if learn_from is not None:
        marks = marks.where(learn_from)
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull() & (F.length("text") <= SAMPLE_CHARS))
    sample = labelled_sample(texts, texts.select("doc_id").join(marks, "doc_id"), "toxic", sample_rows, SAMPLE_CLASS_CHARS)
    return train(sample, totals={int(row["toxic"]): row["count"] for row in marks.groupBy("toxic").count().collect()})


def fold_of(doc_id: str, folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of all documents under `base`, by a model that never saw the labels of held-out ones (fold 2 of 4)."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{base}/labels.parquet"), fold_of("doc_id", 4) != 2)
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
