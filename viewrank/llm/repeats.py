"""Remove long byte strings that occur more than once in a corpus, exactly.

A byte goes if a string of REPEAT_BYTES bytes over it also starts anywhere else, in
another document or the same one; occurrences may overlap but never cross documents.

The corpus is parsed into phrases by a rolling hash: the smallest hash among the first
TRIGGER_BYTES places of a string triggers it. The trigger depends on the string alone, so
equal strings are parsed alike wherever they stand, and neighbouring strings mostly share
a trigger. A phrase is thus a group of neighbouring starts with one trigger:

1. `core`, the text that all strings of a phrase share, is counted over the corpus.
   Phrases whose core occurs once cannot repeat and end here; that is most of a usual corpus.
2. `whole`, the text that the strings of a phrase cover together, is counted next. If it
   occurs again, all strings of the phrase do.
3. Only where equal cores have different surroundings, at the edges of repeats, each start
   is looked up by itself; copies of one surrounding are looked up once.

Every step counts hashes with partial sums and joins the counts back, so a passage that
very many documents share needs no task of its own. Hashes have 64 bits.

A null text has no bytes. A repeated row counts as another document, so both lose what they
share. Different texts under one id are not told apart: what is found in one is cut from
either where it fits. Rows without an id keep all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.arrays import BATCH_BYTES, joined_bytes, mix, powers, slices
from viewrank.llm.graph import stored

REPEAT_BYTES = 400
TRIGGER_BYTES = 128
_GRAM = 8


class Parse:
    """The phrases of some texts: first and last start, trigger place and text of each."""

    def __init__(self, texts: list[bytes | None]):
        data, starts = joined_bytes(texts)
        self.starts = starts
        codes = data.astype(np.uint64)
        for width in (1, 2, 4):
            codes = codes[:-width] | (codes[width:] << np.uint64(8 * width)) if len(codes) > width else codes[:0]
        hashes = mix(codes)
        up, self.down = powers(len(data))
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])))
        last = starts[1:] - 1 - REPEAT_BYTES  # last start of a string in each text
        counts = np.maximum(last - starts[:-1] + 1, 0)
        text = np.repeat(np.arange(len(texts)), counts)
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[:-1][text]
        trigger = self._triggers(hashes)[at] if len(at) else at
        new = np.flatnonzero(np.diff(trigger, prepend=-1) != 0)
        self.text, self.first, self.trigger = text[new], at[new], trigger[new]
        self.last = at[np.append(new[1:], len(at)) - 1] if len(at) else at

    @staticmethod
    def _triggers(hashes: np.ndarray) -> np.ndarray:
        """For each place, where the smallest hash of the next TRIGGER_BYTES places stands (the first, if several)."""
        width = TRIGGER_BYTES
        rows = -(-len(hashes) // width) + 1
        keys = np.full(rows * width, np.iinfo(np.uint64).max)
        keys[: len(hashes)] = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
        blocks = keys.reshape(rows, width)
        ahead = np.minimum.accumulate(blocks, 1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
        return (np.minimum(behind[: len(hashes)], ahead[width - 1 : width - 1 + len(hashes)]) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def hash(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """A hash of the bytes from each start."""
        return mix((self.sums[start + size - _GRAM + 1] - self.sums[start]) * self.down[start]).view(np.int64)

    def cores(self) -> np.ndarray:
        return self.hash(self.trigger, REPEAT_BYTES - TRIGGER_BYTES + 1)

    def wholes(self) -> np.ndarray:
        size = self.last - self.first + REPEAT_BYTES
        place = ((self.trigger - self.first) << 8) | (self.last - self.first)
        return mix(self.hash(self.first, size).view(np.uint64) + place.astype(np.uint64)).view(np.int64)


def phrases(docs: DataFrame) -> DataFrame:
    """All phrases: core, whole, doc_id, and first and last start of their strings in the document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES // 2):
            parse = Parse(batch["text"].cast(pa.binary()).to_pylist())
            begin = parse.starts[parse.text]
            columns = [pa.array(parse.cores()), pa.array(parse.wholes()), batch["doc_id"].take(pa.array(parse.text))]
            columns += [pa.array((parse.first - begin).astype(np.int32)), pa.array((parse.last - begin).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["core", "whole", "doc_id", "first", "last"])

    return docs.mapInArrow(run, "core long, whole long, doc_id long, first int, last int")


def repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once."""
    counts = rows.groupBy(key).agg(F.count("*").alias("times")).where("times > 1").select(key)
    return rows.join(counts, key, "left_semi")


def single_starts(docs: DataFrame) -> DataFrame:
    """A row (content, doc_id, first, last) for each string of the phrases in `open`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES // 2):
            parse = Parse(batch["text"].cast(pa.binary()).to_pylist())
            wanted = batch["open"]
            text = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
            spans = wanted.flatten()
            first, last = (spans.field(k).to_numpy().astype(np.int64) for k in (0, 1))
            fits = last + REPEAT_BYTES < np.diff(parse.starts)[text]
            text, first, last = text[fits], first[fits], last[fits]
            sizes = last - first + 1
            text = np.repeat(text, sizes)
            at = np.repeat(first, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = pa.array(at.astype(np.int32))
            columns = [pa.array(parse.hash(at + parse.starts[text], REPEAT_BYTES)), batch["doc_id"].take(pa.array(text)), place, place]
            yield pa.RecordBatch.from_arrays(columns, ["content", "doc_id", "first", "last"])

    return docs.select("doc_id", "text", "open").mapInArrow(run, "content long, doc_id long, first int, last int")


def spans_by_document(rows: DataFrame, name: str) -> DataFrame:
    """(first, last) of all rows of a document in one array, no longer than its text."""
    return rows.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias(name))


def cut_out(docs: DataFrame) -> DataFrame:
    """Remove the strings that start within the spans in `known` and `found`: doc_id, kept, n_removed, n_spans."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, removed, spans = [], [], []
            for text, *groups in zip(*(batch[name].to_pylist() for name in ("text", "known", "found"))):
                data = np.frombuffer((text or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for group in groups:
                    for span in group or ():
                        if span["last"] + REPEAT_BYTES > len(data):
                            continue
                        edges[span["first"]] += 1
                        edges[span["last"] + REPEAT_BYTES] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (np.diff(gone.view(np.int8)) == 1).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                ["doc_id", "kept", "n_removed", "n_spans"],
            )

    return docs.select("doc_id", "text", "known", "found").mapInArrow(run, "doc_id long, kept binary, n_removed long, n_spans long")


def find_repeats(docs: DataFrame) -> DataFrame:
    """The documents that lose bytes: doc_id, kept (the remaining bytes), n_removed and n_spans."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    shared = stored(repeated(phrases(docs), "core"), "shared-phrases")

    kinds = shared.groupBy("core", "whole").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "first", "last")).alias("sample"))
    kinds = stored(kinds, "phrase-kinds")
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    known = shared.join(kinds.where("times > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    unclear = kinds.join(mixed, "core", "left_semi").select("sample.*")
    marks = spans_by_document(known, "known").join(spans_by_document(unclear, "open"), "doc_id", "full")
    marked = stored(docs.join(marks, "doc_id").dropDuplicates(["doc_id"]), "marked-documents")

    edges = stored(repeated(single_starts(marked.where("open IS NOT NULL")), "content").drop("content"), "repeated-starts")
    return cut_out(marked.join(spans_by_document(edges, "found"), "doc_id", "left")).where("n_removed > 0")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What repeated strings take from each document under `base`, and a digest of what is left."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    cut = find_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("own_sha256"))
    zero = F.lit(0).cast("long")
    return rows.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("cut_sha256", "own_sha256").alias("kept_sha256"),
    )
