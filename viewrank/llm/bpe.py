"""Byte-pair encoding and decoding as streaming transducers.

Merges within a word can change tokens only up to a bounded distance before the end of
what has been read. `sufficient_lookahead` computes that distance from the merge list.
A word of any length is therefore encoded through a buffer of fixed size: tokens that
end further back are stable and are emitted, the others wait for more input.

The encoder follows the settings of a word-end BPE definition of the tokenizers
library: NFC, lower case, white space dropped, words split by kind of character, bytes
written as printable characters, and a mark on the last one of each word. Special
tokens in the text keep their ids. The decoder turns ids back into the library's token
text piece by piece, or into plain text through an incremental UTF-8 decoder. A batch's
texts and ids are in memory; what encoder and decoder add to them is bounded.

A null or empty text has no tokens. Repeated rows each get their result.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.arrays import BATCH_BYTES, slices
from viewrank.llm.pieces import PieceEncoder

WORD_END = "</w>"
_DECODED_TOKENS = 4096
_REMEMBERED = 200_000  # a task's worker keeps them after its stage
# White space but the line feed and the space; Python's own notion also has the control characters 1C to 1F.
_OTHER_SPACE = re.compile("[\t\v-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_characters() -> list[str]:
    """The printable character for each byte: itself if printable in Latin-1, else the next unused one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], parts: dict[int, tuple[int, int]], sizes: dict[int, int]) -> int:
    """Bytes at the end of what has been read within which tokens can still change.

    Compare the merging of a text with that of a longer one. Both agree up to a frontier
    that starts at the end of the shorter text. A merge (left, right) moves it back by
    the length of `left`, and only if `right` starts at the frontier, so that it begins
    with the `left` of the merge that moved the frontier before, which ranks earlier. The
    longest such chain bounds the distance. `merges` has (left, right, merged) by rank,
    `parts` the two parts of each merged token. One byte more covers the word-end mark.
    """
    furthest: dict[int, int] = {}
    for left, right, _ in merges:
        token, before = right, furthest.get(right, 0)
        while token in parts:
            token = parts[token][0]
            before = max(before, furthest.get(token, 0))
        furthest[left] = max(furthest.get(left, 0), before + sizes[left])
    return max(furthest.values(), default=0) + 1


class BpeTransducer:
    """Encoder and decoder of one tokenizer definition (the JSON text of the tokenizers library)."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        vocabulary: dict[str, int] = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        characters = byte_characters()
        self.inner = [vocabulary[c] for c in characters]
        self.last = [vocabulary[c + WORD_END] for c in characters]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in content["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {(a, b): (rank, merged) for rank, (a, b, merged) in reversed([*enumerate(merges)])}
        names = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.sizes = {i: len(t.removesuffix(WORD_END)) for i, t in names.items()}
        self.lookahead = sufficient_lookahead(merges, {merged: (a, b) for a, b, merged in reversed(merges)}, self.sizes)
        self.buffer = 2 * (self.lookahead + max(self.sizes.values()))
        self.token_text = [names.get(i, "").encode() for i in range(max(names) + 1)]
        to_byte = {c: b for b, c in enumerate(characters)}
        special_ids = set(self.special.values())
        self.token_bytes = [
            t.encode() if i in special_ids else bytes(to_byte[c] for c in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END)
            for i, t in ((i, names.get(i, "")) for i in range(max(names) + 1))
        ]
        self.pieces = PieceEncoder(self._encode_words, _REMEMBERED)

    def merged(self, tokens: list[int]) -> list[int]:
        """Apply the merges to tokens: always the earliest in rank, and of those the leftmost."""
        ranks = self.ranks
        none = (len(ranks) + 1, -1)
        found = [ranks.get(pair, none) for pair in zip(tokens, tokens[1:])]
        while found:
            best = min(found)
            if best is none:
                break
            at = found.index(best)
            tokens[at : at + 2] = [best[1]]
            del found[at]
            if at:
                found[at - 1] = ranks.get((tokens[at - 1], tokens[at]), none)
            if at < len(found):
                found[at] = ranks.get((tokens[at], tokens[at + 1]), none)
        return tokens

    def encode_word(self, data: Iterable[int]) -> Iterator[int]:
        """Tokens of one word given as bytes, emitted as soon as they are stable."""
        waiting: list[int] = []
        for byte in data:
            waiting.append(byte)
            if len(waiting) > self.buffer:
                done = 0
                for token in self.merged([self.inner[b] for b in waiting]):
                    if done + self.sizes[token] > len(waiting) - self.lookahead:
                        break
                    done += self.sizes[token]
                    yield token
                del waiting[:done]
        if waiting:
            yield from self.merged([*(self.inner[b] for b in waiting[:-1]), self.last[waiting[-1]]])

    def _encode_words(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces without white space."""
        if self.special.keys() & set(pieces):
            special = {k: np.array([v], np.uint32).tobytes() for k, v in self.special.items()}
            return [special[p] if p in special else self._encode_words([p])[0] for p in pieces]
        return [np.array([t for w in _WORDS.findall(p) for t in self.encode_word(w.encode())], np.uint32).tobytes() for p in pieces]

    def _prepared(self, text: str) -> str:
        """The text in lower case with one kind of white space."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower case without a final sigma
        return _OTHER_SPACE.sub(" ", text.lower()).replace("\n", " ")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        ready = []
        for text in texts:
            parts = self.split_special.split(text or "")
            ready.append(" ".join(p if k % 2 else self._prepared(p) for k, p in enumerate(parts)))
        ids, bounds = self.pieces.encode_texts(pa.array(ready, pa.large_string()), " ")
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: Iterable[int]) -> Iterator[bytes]:
        """The tokens' own texts with a space between them, as the library decodes without a decoder, in UTF-8.

        They come piece by piece, so the text is never held as a whole.
        """
        ids, between = iter(ids), b""
        while part := [*islice(ids, _DECODED_TOKENS)]:
            yield between + b" ".join(map(self.token_text.__getitem__, part))
            between = b" "

    def plain_text(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, piece by piece: bytes wait until they complete a character."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            if text := machine.decode(self.token_bytes[token]):
                yield text
        if text := machine.decode(b"", final=True):
            yield text


@lru_cache(maxsize=1)
def _transducer(definition: str) -> BpeTransducer:
    return BpeTransducer(definition)


def digest(pieces: Iterable[bytes]) -> str:
    """SHA-256 of a text that comes in pieces."""
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece)
    return state.hexdigest()


def encode_and_decode(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 digests of the ids and of the decoded text; with the ids if asked for."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file, of fixed size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _transducer(definition.value)
        for batch in slices(batches, limit=4 * BATCH_BYTES):
            ids = bpe.encode(batch["text"].to_pylist())
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids]),
                "decoded_sha256": pa.array([digest(bpe.decode(i.tolist())) for i in ids]),
            }
            if with_ids:
                columns["ids"] = pa.array([i.view(np.int32) for i in ids], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def document_bpe(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents under `base`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_and_decode(spark.read.parquet(f"{base}/documents.parquet"), f"{folder}/word_bpe_49k.json")
