"""Document fingerprints: the k smallest shingle hashes of a text (a bottom-k sketch).

Two sketches estimate how alike their texts are, how much of one lies in the
other, and how many different shingles a text has. Sketches of parts merge into
the sketch of the whole: keep the k smallest hashes of all parts.

A text is read as shingles of five words (all its words, if fewer). A null or
empty text, or one without words, has an empty sketch; two empty sketches are
alike (1.0), an empty and a filled one are not (0.0). Repeated rows each get
their own result; rows without an id have no neighbour and are left out.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.llm.arrays import BATCH_BYTES, shingle_hashes, slices, word_hashes
from viewrank.llm.ordering import in_key_order

SKETCH_SIZE = 128
PART_SHINGLES = 1 << 16


def sketches(texts: list[bytes | None], k: int = SKETCH_SIZE) -> list[np.ndarray]:
    """The k smallest different shingle hashes of each text, ascending; long texts are merged from the sketches of their parts."""
    hashes, bounds = shingle_hashes(*word_hashes(texts))

    def sketch(a: int, b: int) -> np.ndarray:
        parts = [np.unique(hashes[at : min(at + PART_SHINGLES, b)])[:k] for at in range(a, max(b, a + 1), PART_SHINGLES)]
        return reduce(lambda one, other: merge(one, other, k), parts)

    return [sketch(a, b) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def merge(one: np.ndarray, other: np.ndarray, k: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(one, other)[:k]


def distinct_shingles(sketch: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated number of different shingles; exact below k."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) / (float(sketch[k - 1]) / 2.0**64)


def resemblance(one: np.ndarray, other: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the shingles of both texts together that both have; exact if they are fewer than k."""
    union = merge(one, other, k)
    if not len(union):
        return 1.0
    common = np.intersect1d(one, other, assume_unique=True)
    return int(np.searchsorted(common, union[-1], "right")) / len(union)


def containment(one: np.ndarray, other: np.ndarray, k: int = SKETCH_SIZE) -> float:
    """Estimated share of the shingles of `one` that `other` has too."""
    if not len(one):
        return 1.0
    both = resemblance(one, other, k) * distinct_shingles(merge(one, other, k), k)
    return min(1.0, both / distinct_shingles(one, k))


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def fingerprint_documents(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """doc_id and the sketch of each text as an array of hashes (as signed longs)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = sketches(batch["text"].cast(pa.binary()).to_pylist(), k)
            hashes = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], hashes], ["doc_id", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, hashes array<long>")


def merge_fingerprints(parts: DataFrame, by: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each value of `by` over the `hashes` of its parts.

    Hashes are made distinct before they are ranked, and each task passes on at most
    k of a group, so a group of any size merges.
    """
    unsigned = F.col("hash").bitwiseXOR(F.lit(-(2**63)))
    hashes = parts.select(by, F.explode("hashes").alias("hash")).distinct()
    ranked = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(unsigned))).where(F.col("rank") <= k)
    return ranked.groupBy(by).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "hash"))), lambda x: x["hash"]).alias("hashes"))


def compare_with_next(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint each text and an edited copy of it, and compare it with the edited copy and with the next document.

    In the edited copy the last half of the characters is replaced by as many from the
    start of the next document in doc_id order (the first, after the last). `n_shingles`
    estimates the text's different shingles, `in_edited` the share of them that the edited copy has.
    """

    def results(rows: list[tuple[int, str]], texts: list[str]) -> pa.RecordBatch:
        """`texts` has one more than `rows`: each row's text is followed by that of its next document."""
        edited = []
        for text, following in zip(texts, texts[1:]):
            half = len(text) // 2
            edited.append(text[: len(text) - half] + following[:half])
        own = sketches([t.encode() for t in texts], k)
        other = sketches(raw := [t.encode() for t in edited], k)
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array(rows, pa.int64()),
                "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
                "edited_sha256": [hashlib.sha256(t).hexdigest() for t in raw],
                "fingerprint": [to_text(s) for s in own[:-1]],
                "edited_fingerprint": [to_text(s) for s in other],
                "near_edited": [resemblance(a, b, k) for a, b in zip(own, other)],
                "near_next": [resemblance(a, b, k) for a, b in zip(own, own[1:])],
                "n_shingles": [distinct_shingles(s, k) for s in own[:-1]],
                "in_edited": [containment(a, b, k) for a, b in zip(own, other)],
            }
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[str] = []
        for batch in slices(batches, limit=BATCH_BYTES // 2):
            copies = batch["is_next"].to_pylist()
            if True in copies:  # the row after the segment; if its id is repeated, the first of them
                batch = batch.slice(0, copies.index(True) + 1)
            ids += batch["doc_id"].to_pylist()
            texts += [t or "" for t in batch["text"].to_pylist()]
            if len(ids) > 1:
                yield results(ids[:-1], texts)
                ids, texts = ids[-1:], texts[-1:]
            if True in copies:
                return

    ordered = in_key_order(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "doc_id", with_next=True)
    return ordered.select("doc_id", "text", "is_next").mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_shingles double, in_edited double",
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents under `base`, compared with an edited copy and the next document."""
    return compare_with_next(spark.read.parquet(f"{base}/documents.parquet"))
