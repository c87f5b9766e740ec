"""The words of whole text columns, found in their bytes and compared as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from bookwise.llm.blocks import text_bytes


class Words:
    """All words of a text column, row after row.

    A word is a run of bytes that ``inside`` (256 flags) marks; words never
    cross rows, and null texts have none.  ``fold`` (256 bytes) spells them
    alike.  Row r holds the words ``rows[r]`` up to ``rows[r + 1]``.
    """

    def __init__(self, column: pa.Array, inside: np.ndarray, fold: np.ndarray | None = None):
        data, ends = text_bytes(column)
        within = inside[data]
        begins = within.copy()
        begins[1:] &= ~within[:-1]
        row_starts = ends[:-1][np.diff(ends) > 0]
        begins[row_starts] = within[row_starts]
        self.rows = np.searchsorted(np.flatnonzero(begins), ends)
        self.letters = np.ascontiguousarray((data if fold is None else fold[data])[within])
        self.starts = np.append(np.flatnonzero(begins[within]), len(self.letters)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def array(self) -> pa.LargeBinaryArray:
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self), [None, pa.py_buffer(self.starts), pa.py_buffer(self.letters)])

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each row's ``kept`` words with one space between them."""
        sizes = np.diff(self.starts)[kept]
        number = np.repeat(np.arange(len(sizes)), sizes)
        spaced = np.full(len(number) + len(sizes), ord(" "), dtype=np.uint8)
        spaced[np.arange(len(number)) + number] = self.letters[np.repeat(kept, np.diff(self.starts))]
        # The last word of a row keeps no space: drop it there.
        word_ends = np.cumsum(sizes + 1)
        upto = np.append(0, np.cumsum(kept))[self.rows]
        filled = np.diff(upto) > 0
        stay = np.ones(len(spaced), dtype=bool)
        stay[word_ends[upto[1:][filled] - 1] - 1] = False
        ends = np.append(0, word_ends)[upto] - np.append(0, np.cumsum(filled))
        return pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(spaced[stay]))
