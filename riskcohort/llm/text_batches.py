"""Arrow helpers shared by the operators that read whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that one step works on; bounds a task's memory whatever the batch size.
SLICE_BYTES = 3 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about `max_bytes` of text, and always one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(size)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch, nulls as empty."""
    return pc.fill_null(batch[column].cast(pa.string()), "")


class Words(NamedTuple):
    """Words of several texts: `distinct[codes[bounds[i]:bounds[i + 1]]]` are those of text i, in order."""

    codes: np.ndarray
    bounds: np.ndarray
    distinct: pa.Array

    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> Words:
    """Cut texts at spaces and line ends. Repeated separators give empty words, so joining restores the length."""
    lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy()
    return Words(coded.indices.to_numpy(zero_copy_only=False), offsets - offsets[0], coded.dictionary)


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of several runs, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
