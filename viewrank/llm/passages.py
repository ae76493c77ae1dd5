"""Remove passages that a corpus has had before, found in suffix trees that are dealt out by prefix.

Words are what stands between ASCII white space, unchanged. A word goes if WINDOW_WORDS
consecutive words over it also start earlier: in a document of a smaller id, or further up
in the same one. The first occurrence stays.

A suffix is the text from one word on, as far as WINDOW_WORDS words; a tree over all of
them would need a row for each word of the corpus. So suffixes that cannot matter go first:

1. Neighbouring suffixes with the same rarest phrase (the smallest hash of those that all
   of them hold) form a stretch. A phrase that occurs once in the corpus cannot repeat.
2. Of stretches with equal words only the earliest goes on; all others repeat it.
3. Where a phrase has several surroundings, the suffixes of these earliest stretches are
   dealt out by their first BLOCK_WORDS words. Prefixes that too many suffixes share are
   made longer, block by block, so each group fits into a task.
4. A task reads its suffixes in order. Neighbours in that order tell how deep their
   branches part; the deep nodes, where they agree in all words, are repeated passages.
   A prefix that had to grow to full depth is such a node by itself and needs no tree.

Words and phrases are compared by 64-bit hashes. A null or empty text has no words.
Repeated rows count as one document and each get its result; different texts under one id
count as documents of their own, in the order of a hash of their text. Rows without an id
keep all words. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.arrays import joined_bytes, mix, powers, slices, span_hashes, word_spans
from viewrank.llm.graph import stored

WINDOW_WORDS = 20
PHRASE_WORDS = 11
BLOCK_WORDS = 5
GROUP_SUFFIXES = 1 << 18

BLOCKS = [f"block{k}" for k in range(WINDOW_WORDS // BLOCK_WORDS)]
ID = ["doc_id", "part"]

_WORD_BYTES = np.arange(256, dtype=np.uint8)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_WORD_BYTES[0] = 32  # a word may hold the byte 0, but never a space


class TextWords:
    """Hashes of the words of some texts, and of any run of them."""

    def __init__(self, texts: list[bytes | None]):
        data, starts = joined_bytes(texts)
        folded = _WORD_BYTES[data]
        first, last, self.bounds = word_spans(folded, starts)
        words = span_hashes(folded, first, last) if len(first) else np.zeros(0, np.uint64)
        up, self.down = powers(len(words) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])))

    def hash(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + size] - self.sums[start]) * self.down[start])

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first and last suffix, and place of the rarest phrase of each stretch."""
        counts = np.maximum(np.diff(self.bounds) - WINDOW_WORDS + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(counts.sum()) + np.repeat(self.bounds[:-1] - np.cumsum(counts) + counts, counts)
        if not len(at):
            return text, at, at, at
        places = np.arange(len(self.sums) - PHRASE_WORDS)
        keys = (self.hash(places, PHRASE_WORDS) >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
        least = keys[: len(keys) - WINDOW_WORDS + PHRASE_WORDS]
        for k in range(1, WINDOW_WORDS - PHRASE_WORDS + 1):
            least = np.minimum(least, keys[k : k + len(least)])
        phrase = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(phrase, prepend=-1) != 0)
        return text[new], at[new], at[np.append(new[1:], len(at)) - 1], phrase[new]


def stretches(docs: DataFrame) -> DataFrame:
    """All stretches: phrase, words, the document, and the places of the first and the last suffix."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = TextWords(batch["text"].cast(pa.binary()).to_pylist())
            text, first, last, phrase = words.stretches()
            begin, owner = words.bounds[text], pa.array(text)
            form = ((phrase - first) << 8 | (last - first)).astype(np.uint64)
            whole = mix(words.hash(first, last - first + WINDOW_WORDS) + form)
            columns = [pa.array(words.hash(phrase, PHRASE_WORDS).view(np.int64)), pa.array(whole.view(np.int64))]
            columns += [batch[c].take(owner) for c in ID] + [pa.array((x - begin).astype(np.int32)) for x in (first, last)]
            yield pa.RecordBatch.from_arrays(columns, ["phrase", "words", *ID, "first", "last"])

    return docs.mapInArrow(run, "phrase long, words long, doc_id long, part int, first int, last int")


def suffixes(docs: DataFrame) -> DataFrame:
    """The suffixes that start within the spans in `open`, as hashes of their blocks of words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = TextWords(batch["text"].cast(pa.binary()).to_pylist())
            text = np.repeat(np.arange(batch.num_rows), np.diff(batch["open"].offsets.to_numpy()))
            first, last = (batch["open"].flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            sizes = last - first + 1
            start = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            text = np.repeat(text, sizes)
            at = start + words.bounds[text]
            columns = [pa.array(words.hash(at + BLOCK_WORDS * k, BLOCK_WORDS).view(np.int64)) for k in range(len(BLOCKS))]
            columns += [*(batch[c].take(pa.array(text)) for c in ID), pa.array(start.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [*BLOCKS, *ID, "start"])

    schema = ", ".join([*(f"{b} long" for b in BLOCKS), "doc_id long, part int, start int"])
    return docs.select(*ID, "text", "open").mapInArrow(run, schema)


def with_prefix_length(rows: DataFrame, group: int = GROUP_SUFFIXES) -> DataFrame:
    """Add `length`, the blocks of each suffix's prefix: as few as leave at most `group` suffixes with one prefix, or all.

    There are at most as many crowded prefixes as there are groups of that size, so they are broadcast.
    """
    rows = rows.withColumn("length", F.lit(1))
    for length in range(1, len(BLOCKS)):
        prefix = BLOCKS[:length]
        sizes = rows.where(F.col("length") == length).groupBy(*prefix).count()
        crowded = sizes.where(F.col("count") > group).select(*prefix, F.lit(1).alias("more"))
        rows = rows.join(F.broadcast(crowded), prefix, "left").withColumn("length", F.col("length") + F.coalesce("more", F.lit(0))).drop("more")
    return rows


def later_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the suffix trees of a task, whose leaves come in order, and pass on all leaves of a deep node but its first."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        leaves = np.column_stack([batch[b].to_numpy() for b in BLOCKS])
        above = np.vstack([leaves[:1] + 1 if before is None else before, leaves[:-1]])
        parting = np.cumprod(leaves == above, axis=1).sum(1)  # depth, in blocks, at which a leaf's branch leaves the one before
        yield batch.select([*ID, "start"]).filter(pa.array(parting == len(BLOCKS)))
        before = leaves[-1:]


def repeated_suffixes(rows: DataFrame, group: int = GROUP_SUFFIXES) -> DataFrame:
    """doc_id, part and start of the suffixes whose words also start earlier."""
    rows = with_prefix_length(rows, group)
    grown = [F.when(F.col("length") > k, F.col(b)) for k, b in enumerate(BLOCKS[:-1])]
    trees = rows.where(F.col("length") < len(BLOCKS)).withColumn("prefix", F.xxhash64(*grown))
    ordered = trees.repartition("prefix").sortWithinPartitions(*BLOCKS, *ID, "start").drop("prefix", "length")
    found = ordered.mapInArrow(later_leaves, "doc_id long, part int, start int")

    place = F.struct(*ID, "start")
    nodes = rows.where(F.col("length") == len(BLOCKS))
    earliest = nodes.groupBy(*BLOCKS).agg(F.min(place).alias("earliest"))
    return found.unionByName(nodes.join(earliest, BLOCKS).where(place > F.col("earliest")).select(*ID, "start"))


def spans_of(rows: DataFrame, name: str) -> DataFrame:
    """The spans (first, last) of each document in one array, no longer than its text."""
    return rows.groupBy(*ID).agg(F.collect_list(F.struct("first", "last")).alias(name))


def cut_out(docs: DataFrame) -> DataFrame:
    """Remove the words of all suffixes within the spans in `known` and `found`: n_removed and kept (the words left, joined by one space)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            removed, kept = [], []
            for text, *groups in zip(*(batch[name].to_pylist() for name in ("text", "known", "found"))):
                words = text.encode().split()
                edges = np.zeros(len(words) + 1, np.int64)
                for group in groups:
                    for span in group or ():
                        edges[span["first"]] += 1
                        edges[span["last"] + WINDOW_WORDS] -= 1
                stays = np.cumsum(edges)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(compress(words, stays)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ID), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], [*ID, "n_removed", "kept"])

    return docs.select(*ID, "text", "known", "found").mapInArrow(run, "doc_id long, part int, n_removed long, kept binary")


def with_part(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("part"), F.col("text").cast("string"))


def remove_repeated_passages(docs: DataFrame, group: int = GROUP_SUFFIXES) -> DataFrame:
    """The documents that lose words: doc_id, part (a hash of the text), n_removed and kept."""
    docs = with_part(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")
    known = stretches(docs).groupBy("phrase").agg(F.count("*").alias("times")).where("times > 1").select("phrase")
    shared = stored(stretches(docs).join(known, "phrase", "left_semi"), "shared-stretches")

    place = F.struct(*ID, "first", "last")
    kinds = stored(shared.groupBy("phrase", "words").agg(F.count("*").alias("times"), F.min(place).alias("earliest")), "stretch-kinds")
    later = shared.join(kinds.where("times > 1").drop("times"), ["phrase", "words"]).where(place > F.col("earliest"))
    varied = kinds.groupBy("phrase").agg(F.count("*").alias("kinds")).where("kinds > 1").select("phrase")
    unclear = kinds.join(varied, "phrase", "left_semi").select("earliest.*")
    marks = spans_of(later, "known").join(spans_of(unclear, "open"), ID, "full")
    marked = stored(docs.join(marks, ID).dropDuplicates(ID), "marked-documents")

    leaves = stored(suffixes(marked.where("open IS NOT NULL")), "suffixes")
    found = repeated_suffixes(leaves, group).select(*ID, F.col("start").alias("first"), F.col("start").alias("last"))
    return cut_out(marked.join(spans_of(found, "found"), ID, "left")).where("n_removed > 0")


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, part, n_words, and a digest of all words joined by one space."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [(text or b"").split() for text in batch["text"].cast(pa.binary()).to_pylist()]
            digests = [hashlib.sha256(b" ".join(w)).hexdigest() for w in words]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ID), pa.array(map(len, words), pa.int64()), pa.array(digests, pa.string())], [*ID, "n_words", "sha256"])

    return docs.mapInArrow(run, "doc_id long, part int, n_words long, sha256 string")


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """What repeated passages take from each document under `base`, and a digest of the words left."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    cut = remove_repeated_passages(docs).select(*ID, "n_removed", F.sha2("kept", 256).alias("cut_sha256"))
    return count_words(with_part(docs)).join(cut, ID, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )
