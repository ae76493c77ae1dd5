"""Join documents whose n-gram sets are alike (Jaccard similarity), by MinHash banding and full verification.

1. Each text gets MinHash values, grouped into bands. The number of bands follows from
   the wanted recall: a pair at exactly the wanted similarity shares a band with at least
   that probability, a more similar one with more. Texts with the same words count as
   copies: only one of them goes on, with their number.
2. Texts that share a band hash are linked to the smallest id in its bucket. The
   connected families are the candidates, a small part of a usual corpus.
3. Within families all texts are compared on their full n-gram sets. Families are cut into
   blocks of bounded size and each pair of blocks is one task's work, so a family of any
   size is compared completely, without a row for each pair.
4. Links found connect documents into classes.

N-grams are shingles of five words (see `viewrank.llm.arrays`). Texts without a word, null
ones included, are similar to nothing. Rows without an id get a null class. Rows that
repeat an id with the same text count as copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.arrays import mix, shingle_hashes, slices, word_hashes
from viewrank.llm.graph import components, stored

SIMILARITY = 0.8
RECALL = 0.99
BAND_ROWS = 6

# Bounds of a block of a family, in shingles; each text counts as TEXT_COST more.
BLOCK_SHINGLES = 500_000
TEXT_COST = 200

_STEP = np.uint64(0x9E3779B97F4A7C15)


def band_count(similarity: float, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands of `rows` MinHash values so that a pair of this similarity shares one with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1


def text_keys(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit key of the word sequence of each text, as two columns."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    values = mix(words + place.astype(np.uint64) * _STEP)
    keys = []
    for _ in range(2):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
        keys.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
        values = mix(values + _STEP)
    return keys[0], keys[1]


def band_hashes(shingles: np.ndarray, bounds: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One row for each text with shingles, one column for each band."""
    first = bounds[:-1][np.diff(bounds) > 0]
    found = np.zeros((len(first), bands), np.uint64)
    if not len(first):
        return found
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for band in range(bands):
        value = np.full(len(first), band + 1, np.uint64)
        for seed in seeds[band * rows : (band + 1) * rows]:
            value = mix(value * _STEP + np.minimum.reduceat(shingles * seed, first))
        found[:, band] = value
    return found


def sign(docs: DataFrame, bands: int) -> DataFrame:
    """doc_id, text key, number of shingles and band hashes of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, word_bounds = word_hashes(batch["text"].cast(pa.binary()).to_pylist())
            shingles, bounds = shingle_hashes(words, word_bounds)
            sizes = np.diff(bounds)
            hashes = band_hashes(shingles, bounds, bands).view(np.int64).ravel()
            ends = np.concatenate(([0], np.cumsum((sizes > 0) * bands))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes))
            columns = [batch["doc_id"], *map(pa.array, text_keys(words, word_bounds)), pa.array(sizes), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key_a", "key_b", "n_shingles", "bands"])

    return docs.mapInArrow(run, "doc_id long, key_a long, key_b long, n_shingles long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, text key and the sorted different shingle hashes of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, word_bounds = word_hashes(batch["text"].cast(pa.binary()).to_pylist())
            shingles, bounds = shingle_hashes(words, word_bounds)
            sets = pa.array([np.unique(shingles[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64()))
            columns = [batch["doc_id"], *map(pa.array, text_keys(words, word_bounds)), sets]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "key_a", "key_b", "shingles"])

    return docs.mapInArrow(run, "text_id long, key_a long, key_b long, shingles array<long>")


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    owner, token = owner[shared], np.unique(token[shared], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, 4_000_000 // len(sets))
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        a, b = np.searchsorted(token, (start, start + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], token[a:b] - start] = 1
        common += part @ part.T
    return common


def compare_blocks(similarity: float):
    """The function that compares two blocks of a family (or one with itself)."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies = table["text_id"].to_numpy(), table["copies"].to_numpy()
        block, sets = table["block"].to_numpy(), [s.values.to_numpy() for s in table["shingles"]]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = common_shingles(sets)
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if table["first"][0] != table["second"][0]:
            linked &= block[:, None] != block[None, :]
        root = ids.copy()
        while True:
            best = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
            if (best == root).all():
                break
            root = best
        return pa.table({"text_id": ids, "links": (linked * copies[None, :]).sum(1).astype(np.int64), "root": root})

    return run


def join_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id and n_links of every document.

    The class is the smallest doc_id that links lead to. n_links counts the other
    documents, copies included, with at least this similarity.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(sign(docs, band_count(similarity)), "signatures")
    texts = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key_a", "key_b")
    texts = texts.agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    texts = stored(texts, "texts")

    buckets = texts.select("text_id", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(F.min("text_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    families = components(buckets.join(leaders, "band").select(F.col("text_id").alias("a"), F.col("leader").alias("b")))

    members = families.join(texts.drop("bands"), families["node"] == texts["text_id"]).drop("node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.col("n_shingles") + TEXT_COST) / BLOCK_SHINGLES).alias("blocks"))
    members = stored(members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks")), "families")
    candidates = docs.join(members.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
    sets = shingle_sets(candidates).dropDuplicates(["text_id", "key_a", "key_b"])
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    dealt = members.join(sets, ["text_id", "key_a", "key_b"]).select("component", "text_id", "copies", "block", "shingles", other)
    dealt = dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")
    compared = dealt.groupBy("component", "first", "second").applyInArrow(compare_blocks(similarity), "text_id long, links long, root long")
    compared = stored(compared, "compared")

    classes = components(compared.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("text_id").agg(F.sum("links").alias("links"))
    found = texts.select("key_a", "key_b", "text_id", "copies").join(links, "text_id", "left")
    found = found.join(classes, found["text_id"] == classes["node"], "left")
    found = found.select("key_a", "key_b", F.coalesce("component", "text_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = signed.select("doc_id", "key_a", "key_b", "n_shingles")
    same = (rows["n_shingles"] > 0) & (rows["key_a"] == found["key_a"]) & (rows["key_b"] == found["key_b"])
    joined = rows.join(found, same, "left")
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return joined.select("doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with the smallest id of their class, with their columns.

    Rows without an id stay. Ids are taken to be unique: rows that share one stay or go together.
    """
    found = join_near_duplicates(docs, similarity).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near duplicates among all documents under `base`."""
    return join_near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
