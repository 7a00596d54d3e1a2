"""Vector bin packing of training examples into fixed-length sequences.

A sequence has three limits at once: tokens, segments and loss-bearing tokens.
Each open sequence takes, among the waiting examples that still fit, the one
whose demands have the largest dot product with what is left. Every task packs
the rows it reads, so nothing is shuffled and a lost task repeats its own work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskcohort.llm.text_batches import text_slices, texts_of
from riskcohort.llm.token_ids import encode_documents

# Examples that wait in a task for a place; more give a better fit and take more memory.
WAITING = 1_500
SLICE_BYTES = 10 << 20


class Limits(NamedTuple):
    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """Where tokens `start` to `start + length` of an example stand; sequence -1 means that it fits nowhere."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Packs a stream of examples. With `cut`, an example whose tokens all bear loss may be cut to fill a sequence."""

    def __init__(self, limits: Limits, cut: bool):
        self.limits, self.cut = limits, cut
        self.size = np.array(limits, np.int64)
        self.demand = np.zeros((0, 3), np.int64)  # tokens, segments, loss-bearing tokens
        self.origin = np.zeros((0, 2), np.int64)  # example, start
        self.sequences = 0

    def add(self, examples: np.ndarray, tokens: np.ndarray, loss_tokens: np.ndarray) -> Iterator[Piece]:
        """Take examples in; yield the pieces that found their place."""
        most = min(self.limits.tokens, self.limits.loss_tokens)
        starts = np.zeros(len(tokens), np.int64)
        if self.cut:
            for i in np.flatnonzero((tokens == loss_tokens) & (tokens >= most)):
                full = tokens[i] // most
                for k in range(full):
                    yield Piece(int(examples[i]), k * most, most, self._next(), 0)
                starts[i] = full * most
        left, loss = tokens - starts, np.where(starts > 0, tokens - starts, loss_tokens)
        whole = (left <= self.limits.tokens) & (loss <= self.limits.loss_tokens)
        for i in np.flatnonzero(~whole):
            yield Piece(int(examples[i]), 0, int(tokens[i]), -1, 0)
        keep = whole & (left > 0)
        self.demand = np.concatenate([self.demand, np.stack([left, np.ones_like(left), loss], 1)[keep]])
        self.origin = np.concatenate([self.origin, np.stack([examples, starts], 1)[keep]])
        while len(self.demand) > WAITING:
            yield from self._fill()

    def finish(self) -> Iterator[Piece]:
        while len(self.demand):
            yield from self._fill()

    def _next(self) -> int:
        self.sequences += 1
        return self.sequences - 1

    def _fill(self) -> Iterator[Piece]:
        """Fill one sequence from the first waiting examples."""
        demand, origin = self.demand[: 2 * WAITING], self.origin[: 2 * WAITING]
        left, sequence, gone = self.size.copy(), self._next(), np.zeros(len(demand), bool)
        while left.min() > 0:
            fits = ~gone & (demand <= left).all(axis=1)
            if not fits.any():
                break
            best = int(np.where(fits, demand @ (left / self.size**2), -1.0).argmax())
            yield Piece(int(origin[best, 0]), int(origin[best, 1]), int(demand[best, 0]), sequence, int(self.size[0] - left[0]))
            left -= demand[best]
            gone[best] = True
        rest = int(min(left[0], left[2]))
        if self.cut and rest > 0 and left[1] > 0:
            able = np.flatnonzero(~gone & (demand[:, 0] == demand[:, 2]) & (demand[:, 0] > rest))
            if len(able):
                best = able[demand[able, 0].argmax()]
                yield Piece(int(origin[best, 0]), int(origin[best, 1]), rest, sequence, int(self.size[0] - left[0]))
                demand[best] -= (rest, 0, rest)
                origin[best, 1] += rest
        stay = np.concatenate([~gone, np.ones(len(self.demand) - len(gone), bool)])
        self.demand, self.origin = self.demand[stay], self.origin[stay]


def _global_id(sequence: np.ndarray) -> pa.Array:
    """Sequence ids that no other task gives; null for examples that fit nowhere."""
    return pa.array(sequence + (TaskContext.get().partitionId() << 33), pa.int64(), mask=sequence < 0)


def _pack_examples(batches: Iterable[pa.RecordBatch], limits: Limits, cut: bool) -> Iterator[pa.RecordBatch]:
    packer = Packer(limits, cut)

    def rows(pieces: Iterable[Piece]) -> pa.RecordBatch:
        x = np.array(list(pieces), np.int64).reshape(-1, 5)
        return pa.RecordBatch.from_arrays([*map(pa.array, x.T[:3]), _global_id(x[:, 3]), pa.array(x[:, 4])], ["example_id", "start", "length", "sequence_id", "offset"])

    for batch in batches:
        yield rows(packer.add(*(batch[c].fill_null(0).to_numpy(zero_copy_only=False) for c in ("example_id", "n_tokens", "n_loss_tokens"))))
    yield rows(packer.finish())


def pack_examples(examples: DataFrame, limits: Limits = Limits(), cut: bool = False) -> DataFrame:
    """Place examples, given by example_id, n_tokens and n_loss_tokens, into sequences.

    Returns one row per piece: example_id, start, length, sequence_id, offset. Without `cut` each example is one piece.
    Examples beyond a limit of their own get a null sequence_id; examples without tokens get no row; null counts are
    0. Repeated rows are packed each. Other columns are dropped. Sequences are dense except the last few of each task.
    """
    rows = examples.selectExpr("cast(example_id as bigint) example_id", "cast(n_tokens as bigint) n_tokens", "cast(n_loss_tokens as bigint) n_loss_tokens")
    return rows.mapInArrow(partial(_pack_examples, limits=limits, cut=cut), "example_id bigint, start bigint, length bigint, sequence_id bigint, offset bigint")


def _pack_documents(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, limits: Limits) -> Iterator[pa.RecordBatch]:
    packer, waiting, seen = Packer(limits, cut=True), {}, 0

    def rows(pieces: Iterable[Piece]) -> pa.RecordBatch:
        x = np.array(list(pieces), np.int64).reshape(-1, 5)
        docs = [waiting[i] for i in x[:, 0].tolist()]
        ids = [d[1][start - d[2] : start - d[2] + length].tobytes() for d, start, length in zip(docs, x[:, 1].tolist(), x[:, 2].tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in docs], pa.int64()), pa.array(x[:, 1]), pa.array(x[:, 2]), pa.array([d[3] for d in docs], pa.int64()), _global_id(x[:, 3]), pa.array(x[:, 4]), pa.array(ids, pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )

    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        ids, counts = encode_documents(tokenizer, texts_of(batch), end_id)
        ids, ends = ids.astype("<u4"), np.cumsum(counts)
        for i, (doc, end, n) in enumerate(zip(batch["doc_id"].to_pylist(), ends.tolist(), counts.tolist())):
            waiting[seen + i] = (doc, ids[end - n : end], 0, n)
        yield rows(packer.add(np.arange(seen, seen + len(counts)), counts, counts))
        seen += len(counts)
        # Keep only the ids of what still waits, so that a slice's memory is freed.
        waiting = {i: (doc, tokens[start - first :].copy(), start, n) for i, start in packer.origin.tolist() for doc, tokens, first, n in [waiting[i]]}
    yield rows(packer.finish())


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits()) -> DataFrame:
    """Tokenize whole texts and pack them, every token learned, into sequences; documents are cut to fill them.

    `documents` has doc_id and text; other columns are dropped. Null texts count as empty and give the end id alone.
    Returns one row per piece: doc_id, start, length, doc_tokens (all ids of the document), sequence_id, offset, and
    the piece's `ids` as little-endian uint32. Each id lies in exactly one piece. Repeated doc_ids are packed each.
    """
    return documents.select("doc_id", "text").mapInArrow(
        partial(_pack_documents, tokenizer=tokenizer, end_id=end_id, limits=limits),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary",
    )
