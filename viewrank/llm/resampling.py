"""Draw the documents that resemble a target collection most, at random but in proportion.

A text is lowered (A-Z only) and cut into words by a pre-tokenizer, which returns each
word with its offsets. The runs of words between two offsets are the features; their
CRC-32 picks one of BUCKETS buckets. Where the target's share of a bucket exceeds that of
the documents, the bucket has a gain. A document's weight is the mean gain of its
features. Noise that follows from its id alone is added, so the highest scores are a draw
without replacement in proportion to the exponential of the weights, and a rerun draws the same ones.

Only documents of at least LEAST_WORDS words can be drawn. A null or empty text has no
features and weight 0. Repeated rows are scored, and may be drawn, each by itself; rows
without an id have no score. An empty target favours buckets that are rare in the
documents; from an empty table nothing is drawn. Other columns are not read.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from viewrank.llm.arrays import slices
from viewrank.llm.graph import stored

RUN_WORDS = 1
BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = "2024"

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BLOCK_CHARS = 1 << 18
_REMEMBERED = 1 << 20


class FeatureBuckets(dict):
    """The bucket of each feature, looked up or computed; forgets all when it holds too many."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature.encode()) % self.buckets
        return bucket


def blocks(text: str) -> Iterator[tuple[int, str]]:
    """The text in parts of bounded size, each with its offset; no word is cut."""
    start = 0
    while len(text) - start > _BLOCK_CHARS:
        gap = _GAP.search(text, start + _BLOCK_CHARS)
        if gap is None:
            break
        yield start, text[start : gap.start()]
        start = gap.start()
    yield start, text[start:]


def text_features(text: str | None, splitter: pre_tokenizers.PreTokenizer, run_words: int = RUN_WORDS) -> Iterator[tuple[int, list[str]]]:
    """Number of words, and all runs of 1 to `run_words` words joined by one space, part by part."""
    lowered = (text or "").encode().lower().decode()
    spans: list[tuple[int, int]] = []
    for offset, block in blocks(lowered):
        words = splitter.pre_tokenize_str(block)
        features = [word for word, _ in words]
        if run_words > 1:
            before = len(spans)
            spans += [(offset + a, offset + b) for _, (a, b) in words]
            for size in range(2, run_words + 1):
                ends = range(max(before, size - 1), len(spans))
                features += [_GAP.sub(" ", lowered[spans[end - size + 1][0] : spans[end][1]]) for end in ends]
            del spans[: 1 - run_words]
        yield len(words), features


def count_features(texts: DataFrame, keep: list[str], run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """The columns in `keep`, n_words, and the bucket of each feature of the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(_WORD), "removed", invert=True)
        found = FeatureBuckets(buckets)
        for batch in slices(batches):
            n_words, rows = [], []
            for text in batch["text"]:
                parts = [(n, np.fromiter(map(found.__getitem__, names), np.int32, len(names))) for n, names in text_features(text.as_py(), splitter, run_words)]
                n_words.append(sum(n for n, _ in parts))
                rows.append(np.concatenate([ids for _, ids in parts]))
            ends = np.cumsum([0, *map(len, rows)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(n_words, pa.int64()), lists], [*keep, "n_words", "buckets"])

    kept = [F.col(c).cast("long") for c in keep]
    schema = ", ".join([*(f"{c} long" for c in keep), "n_words long, buckets array<int>"])
    return texts.select(*kept, F.col("text").cast("string")).mapInArrow(run, schema)


def histogram(counted: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Features in each bucket; as many rows as there are buckets reach the driver."""
    found = dict(counted.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect())
    return [found.get(k, 0) for k in range(buckets)]


def gains(documents: list[int], target: list[int]) -> np.ndarray:
    """1000 times the logarithm of how much larger the target's share of each bucket is, rounded down; each bucket counts once more than it was met."""
    rest, wanted = sum(documents) + len(documents), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * rest / ((s + 1) * wanted))) for s, t in zip(documents, target)], np.int64)


def weigh(counted: DataFrame, gain: np.ndarray, seed: str = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight (mean gain, rounded down) and score of each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["buckets"]
            ends = lists.offsets.to_numpy().astype(np.int64)
            sums = np.concatenate(([0], np.cumsum(gain[lists.flatten().to_numpy()])))[ends - ends[0]]
            sizes = np.diff(ends)
            columns = [batch["doc_id"], batch["n_words"], pa.array(sizes), pa.array(np.diff(sums) // np.maximum(sizes, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    weighed = counted.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))


def draw_highest(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add `rank` (1, 2, ...) for the highest `percent` of the scores among documents that are long enough, null for all others.

    Documents are counted per score first: scores are whole numbers of a bounded range, so
    that is a small table. It tells how many stand above each score, and only documents of
    one score are ordered among themselves, by doc_id. The noise spreads even equal weights over thousands of scores.
    """
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("level"))
    up_to = F.sum("level").over(Window.orderBy(F.desc("score")))
    levels = levels.select("score", (up_to - F.col("level")).alias("above"), F.sum("level").over(Window.partitionBy()).alias("of"))
    levels = levels.withColumn("drawn", F.floor(F.col("of") * percent / 100)).where("above < drawn").drop("of")
    placed = scored.withColumn("able", able).join(F.broadcast(levels.withColumn("able", F.lit(True))), ["score", "able"], "left")
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.where("above IS NOT NULL").withColumn("rank", F.when(rank <= F.col("drawn"), rank))
    others = placed.where("above IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(*scored.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document; ranked ones are drawn."""
    counted = stored(count_features(docs, ["doc_id"], run_words, buckets), "document-features")
    gain = gains(histogram(counted, buckets), histogram(count_features(target, [], run_words, buckets), buckets))
    return draw_highest(stored(weigh(counted, gain), "document-scores"), percent)


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Weigh all documents under `base` by their likeness to the benchmark texts and draw a tenth."""
    drawn = resample(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
