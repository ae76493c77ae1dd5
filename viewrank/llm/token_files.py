"""Tokenized documents as ORC files.

Each row holds a document's token ids, closed by an end id. Documents stand in
ascending doc_id order, file after file. ORC stores the integer columns run-length
encoded, in stripes that are read in parallel; row indexes and Bloom filters on doc_id
let a reader skip what cannot hold the ids it asks for.

A null or empty text has only the end id. Repeated rows are written as often as they
occur; rows without an id have no place in the order and are left out.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewrank.llm.arrays import BATCH_BYTES, slices
from viewrank.llm.bpe import byte_characters
from viewrank.llm.ordering import in_key_order
from viewrank.llm.pieces import PieceEncoder
from viewrank.session import fresh_dir

END_ID = 0

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

# Byte-level tokenizers never join across the start of a space that no other white space
# follows. Texts are cut there, unless they hold other white space or the cutting mark.
_CUT = "\0"
_LEFT_WHOLE = "[ ][ \n]|[\0\t\v-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# The split that byte-level tokenizers make before they merge bytes, with the cutting mark
# as an end of text, and the last of the characters whose classes no Unicode version has changed.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\0]+|\s+(?![^\s\0])|\s+")
_SETTLED = "\u024f"

_REMEMBERED = 400_000
_WORDS_A_CALL = 1000


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer of the tokenizers library, each different word once.

    Texts are cut into pieces, and new pieces into words. The library's model merges the
    words; whatever has special tokens or rare characters goes through all of the library.
    """

    def __init__(self, definition: str):
        content = json.loads(definition)
        split = content["pre_tokenizer"] or {}
        if content["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split.get("use_regex", True):
            raise ValueError("the tokenizer must be a byte-level one that leaves texts as they are")
        special = [re.escape(token["content"]) for token in content["added_tokens"]]
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = Tokenizer.from_str(json.dumps(content | {"added_tokens": [], "pre_tokenizer": None, "post_processor": None}))
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in content["model"]["vocab"].items():
            self.sizes[i] = len(token)
        self.left_to_library = re.compile("|".join([f"[^\0-{_SETTLED}]", *special]))
        self.to_characters = {b: c for b, c in enumerate(byte_characters()) if chr(b) != _CUT}
        self.pieces = PieceEncoder(self._encode_pieces, _REMEMBERED)
        self.words = PieceEncoder(self._encode_words, _REMEMBERED)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.uint32) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        left = [k for k, piece in enumerate(pieces) if self.left_to_library.search(piece)]
        apart = {k: ids.tobytes() for k, ids in zip(left, self._encode([pieces[k] for k in left]))}
        plain = [piece for k, piece in enumerate(pieces) if k not in apart] if apart else pieces
        words = _WORDS.findall(_CUT.join(plain))
        ids, starts = self.words.encode_each(pa.array(words, pa.large_string()))
        last = np.searchsorted(np.cumsum([*map(len, words)]), np.cumsum([*map(len, plain)]), "right")
        data, ends = ids.tobytes(), (4 * starts[last]).tolist()
        found = (data[a:b] for a, b in zip([0, *ends], ends))
        return [apart[k] if k in apart else next(found) for k in range(len(pieces))]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Merge many words in few calls; the tokens' lengths tell where each word ends."""
        if not words:
            return []
        written = _CUT.join(words).encode().decode("latin-1").translate(self.to_characters).split(_CUT)
        calls = [written[k : k + _WORDS_A_CALL] for k in range(0, len(written), _WORDS_A_CALL)]
        found = self.model.encode_batch_fast(calls, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.array(part.ids, np.uint32) for part in found])
        ends = 4 * np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([*map(len, written)]), "right")
        data, ends = ids.tobytes(), ends.tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        return self.encode_array(pa.array(texts, pa.large_string()))

    def encode_array(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of an Arrow array."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, _LEFT_WHOLE)
        cut = pc.replace_substring(pc.if_else(whole, "", texts), " ", _CUT + " ")
        ids, bounds = self.pieces.encode_texts(cut, _CUT)
        found = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        left = pc.indices_nonzero(whole).to_pylist()
        for k, own in zip(left, self._encode(texts.filter(whole).to_pylist())):
            found[k] = own
        return found


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
    return TextEncoder(definition)


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, segment, before (ids before the document in its segment) and ids, in doc_id order."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, of fixed size
    end = np.array([END_ID], np.uint32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(definition.value), 0
        for batch in slices(batches, limit=4 * BATCH_BYTES):
            ids = encoder.encode_array(batch["text"])
            ends = np.cumsum([0] + [len(x) + 1 for x in ids])
            values = np.concatenate([part for x in ids for part in (x, end)]).view(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["segment"], pa.array(before + ends[:-1]), lists], ["doc_id", "segment", "before", "ids"]
            )
            before += int(ends[-1])

    ordered = in_key_order(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "doc_id")
    return ordered.select("doc_id", "segment", "text").mapInArrow(run, "doc_id long, segment int, before long, ids array<int>")


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Tokenize the documents into new ORC files under `path`."""
    tokenize(docs, tokenizer_file).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids in all documents before it) and ids of each stored document.

    Filters on doc_id reach the files' indexes and Bloom filters.
    """
    rows = spark.read.orc(path)
    ends = rows.groupBy("segment").agg(F.max(F.col("before") + F.size("ids")).alias("total"))
    earlier = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    shifts = ends.select("segment", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    return rows.join(F.broadcast(shifts), "segment").select("doc_id", (F.col("before") + F.col("shift")).alias("start"), "ids")


def token_checksums(stored: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (CRC-32 of the ids as little-endian 32-bit integers)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            ends = ids.offsets.to_numpy()
            data = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return stored.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize all documents under `base` into ORC files in the shared folder, and sum up what the files hold."""
    path = fresh_dir(spark, "token-files")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_files(spark.read.parquet(f"{base}/documents.parquet"), f"{folder}/byte_bpe_50k.json", path)
    return token_checksums(read_token_files(spark, path))
