"""Encode texts piece by piece, each different piece once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 800_000


class PieceEncoder:
    """Looks up the ids of pieces, and encodes those it has not met lately in one call.

    Two generations of at most `remembered` pieces each are kept, so memory is bounded
    and frequent pieces stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self.encode = encode
        self.remembered = remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids_of(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as unsigned 32-bit integers."""
        found = [*map(self.recent.get, pieces)]
        missing = [k for k, ids in enumerate(found) if ids is None]
        for k in missing:
            found[k] = self.older.get(pieces[k])
        new = [k for k in missing if found[k] is None]
        for k, ids in zip(new, self.encode([pieces[k] for k in new])):
            found[k] = ids
        if len(self.recent) + len(missing) > self.remembered:
            self.older, self.recent = self.recent, {}
        self.recent.update((pieces[k], found[k]) for k in missing)
        return found

    def encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and where each piece's ids start (one more at the end)."""
        coded = pieces.dictionary_encode()
        ids = self.ids_of(coded.dictionary.to_pylist())
        starts = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.Array.from_buffers(pa.uint32(), int(starts[-1]), [None, pa.py_buffer(b"".join(ids))])
        found = pa.LargeListArray.from_arrays(starts, values).take(coded.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()

    def encode_texts(self, texts: pa.Array, separator: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids start (one more at the end); texts are cut at the separator."""
        lists = pc.split_pattern(texts, separator)
        ids, starts = self.encode_each(lists.flatten())
        bounds = np.cumsum(np.concatenate(([0], pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))))
        return ids, starts[bounds]
