"""Benchmark decontamination by q-gram filtering and banded alignment.

Benchmark items are looked for in pieces: long stretches, and short windows that
overlap, so that excerpts are found too. A piece of m characters that stands in
a text with at most k edits shares at least m + 1 - q (k + 1) of its q-grams
with it, all on diagonals that differ by k at most. Shared q-grams are counted in
overlapping diagonal bands; only bands that reach the bound are aligned.
Neighbouring hits of an item become one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcohort.llm.text_batches import gather_runs, text_slices, texts_of

Q = 10
EDIT_SHARE = 0.06
# Items are cut into stretches of about this many characters, and into windows that begin every STEP characters or
# closer. Every excerpt of WINDOW + STEP characters holds a whole window.
STRETCH_CHARS, WINDOW, STEP = 300, 75, 25
# Items under this many characters share too few q-grams to allow edits; they are looked for as whole words.
EXACT_CHARS = 2 * Q
# Benchmark characters that one pass over the documents looks for; larger benchmarks take several passes. Each takes
# about 50 bytes of a task's memory.
BLOCK_CHARS = 5_000_000
# Characters of texts that are aligned at once.
ALIGNED_CHARS = 1 << 20
FLAG_BITS = 22
SLICE_BYTES = 4 << 20
SPACE = 0x20


@cache
def _folded() -> np.ndarray:
    """Letters in lower case and digits stay, code point 0 stays as a border, everything else is a space."""
    table = np.full(0x110000, SPACE, np.uint32)
    for cp in range(0x110000):
        if chr(cp).isalnum():
            table[cp] = ord(chr(cp).lower()[0])
    table[0] = 0
    return table


def fold(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters with runs of spaces as one, and where each stood in the text."""
    points = _folded()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != SPACE) | (points[:-1] != SPACE)
    at = np.flatnonzero(keep)
    return points[at], at


def qgram_hashes(points: np.ndarray, q: int = Q) -> np.ndarray:
    """A 32-bit hash of every q-gram; sums of doubled lengths keep it to a few passes."""
    if len(points) < q:
        return np.zeros(0, np.uint32)
    base, out, length = 0x9E3779B1, None, 0
    part, size = points * np.uint32(0x85EBCA6B) ^ points >> np.uint32(3), 1
    while size <= q:
        if q & size:
            out = part if out is None else out[: len(part) - length] * np.uint32(pow(base, size, 1 << 32)) + part[length:]
            length += size
        part, size = part[: max(0, len(part) - size)] * np.uint32(pow(base, size, 1 << 32)) + part[size:], 2 * size
    out = out[: len(points) - q + 1]
    return out ^ out >> np.uint32(15)


class Passages(NamedTuple):
    """Benchmark items, their pieces, and an index of the pieces' q-grams."""

    ids: np.ndarray  # per item: its id and first point
    begins: np.ndarray
    points: np.ndarray  # folded items in a row
    items: np.ndarray  # per piece: row of its item, first point, size and edits allowed
    firsts: np.ndarray
    sizes: np.ndarray
    edits: np.ndarray
    hashes: np.ndarray  # distinct, sorted
    starts: np.ndarray  # first posting of each hash
    pieces: np.ndarray  # postings: piece and place in it
    places: np.ndarray
    flags: np.ndarray  # by the top bits of a hash, whether any piece has it
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: sorted hashes of short items, and their rows


def cuts(size: int) -> set[tuple[int, int]]:
    """First character and size of the pieces of an item."""
    ends = np.linspace(0, size, max(1, round(size / STRETCH_CHARS)) + 1).astype(int).tolist()
    out = {(a, b - a) for a, b in zip(ends, ends[1:])}
    if size > WINDOW:
        out |= {(a, WINDOW) for a in np.linspace(0, size - WINDOW, -(-(size - WINDOW) // STEP) + 1).astype(int).tolist()}
    return out


def index_passages(items: list[tuple[int, str]]) -> Passages:
    ids, texts, pieces, done = [], [], [], 0
    short: dict[int, list[tuple[int, int]]] = {}
    for item, text in items:
        points, _ = fold((text or "").replace("\0", " "))
        filled = np.flatnonzero(points != SPACE)
        if not len(filled):
            continue
        points = points[filled[0] : filled[-1] + 1]
        if len(points) < EXACT_CHARS:
            short.setdefault(len(points), []).append((int(qgram_hashes(points, len(points))[0]), len(ids)))
        else:
            pieces += [(len(ids), done + first, size) for first, size in sorted(cuts(len(points)))]
        ids.append(item)
        texts.append(points)
        done += len(points)
    flat = np.concatenate([*texts, np.zeros(0, np.uint32)])
    owner, firsts, sizes = np.array(pieces, np.int64).reshape(-1, 3).T
    edits = np.minimum((sizes * EDIT_SHARE).astype(np.int64), sizes // Q - 1)
    grams = sizes - Q + 1
    places = gather_runs(np.zeros(len(sizes), np.int64), grams)
    hashed = qgram_hashes(flat)[np.repeat(firsts, grams) + places] if len(sizes) else np.zeros(0, np.uint32)
    order = np.argsort(hashed, kind="stable")
    hashes, starts = np.unique(hashed[order], return_index=True)
    flags = np.zeros(1 << FLAG_BITS, bool)
    flags[hashes >> np.uint32(32 - FLAG_BITS)] = True
    posted = np.repeat(np.arange(len(sizes), dtype=np.int32), grams)[order]
    exact = {n: tuple(np.array(sorted(rows), np.int64).T) for n, rows in short.items()}
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    return Passages(np.array(ids, np.int64), begins, flat, owner, firsts, sizes, edits, hashes, np.append(starts, len(hashed)), posted, places.astype(np.int32)[order], flags, exact)


def align(passages: np.ndarray, sizes: np.ndarray, texts: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a stretch of its text, and the shift at the stretch's end.

    One passage and text per row; `sizes` are the passages' lengths. `cost` has the cost of starting at each shift, and
    only paths within these shifts are tried. A stretch with shift s ends at the passage's length + s.
    """
    width = cost.shape[1]
    steps = np.arange(width, dtype=np.int32)
    cost = cost.astype(np.int32)
    edits, shift = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in range(int(sizes.max())):
        new = cost + (texts[:, i : i + width] != passages[:, i, None])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(new - steps, axis=1) + steps
        done = np.flatnonzero(sizes == i + 1)
        if len(done):
            shift[done] = cost[done].argmin(1)
            edits[done] = cost[done, shift[done]]
    return edits, shift


def _place(index: Passages, firsts: np.ndarray, sizes: np.ndarray, points: np.ndarray, diagonals: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits, start and end of the best stretch for each part of an item, up to `reach` characters around a diagonal."""
    out = np.zeros((3, len(firsts)), np.int64)
    borders = np.concatenate([[-1], np.flatnonzero(points == 0), [len(points)]])
    by_size = np.lexsort((reach, sizes))
    together = max(1, ALIGNED_CHARS // int(sizes.max(initial=0) + 2 * reach.max(initial=0) + 1))
    for at in range(0, len(by_size), together):
        rows = by_size[at : at + together]
        size, far = sizes[rows], int(reach[rows].max())
        longest, width = int(size.max()), 2 * far + 1
        middle = np.clip(diagonals[rows] + size // 2, 0, len(points) - 1)
        text = np.searchsorted(borders, middle, side="right")
        low, high = borders[text - 1][:, None] + 1, borders[np.minimum(text, len(borders) - 1)][:, None]

        def stretch(where: np.ndarray, low: np.ndarray = low, high: np.ndarray = high) -> np.ndarray:
            return np.where((where >= low) & (where < high), points[np.clip(where, 0, len(points) - 1)].astype(np.int32), -1)

        along, across = np.arange(longest), np.arange(longest + width)
        forward = index.points[np.minimum(firsts[rows, None] + along, len(index.points) - 1)]
        backward = index.points[np.maximum(firsts[rows, None] + size[:, None] - 1 - along, 0)]
        first = diagonals[rows] - far
        edits, shift = align(forward.astype(np.int32), size, stretch(first[:, None] + across), np.zeros((len(rows), width), np.int32))
        end = np.minimum(first + size + shift, high[:, 0])
        # Back from the end, to find where the stretch starts.
        steps = np.arange(width) - far
        fixed = np.broadcast_to(np.where(steps < 0, 1 << 20, steps), (len(rows), width))
        _, back = align(backward.astype(np.int32), size, stretch(end[:, None] - 1 + far - across), fixed)
        out[:, rows] = edits, np.maximum(end - (size + back - far), low[:, 0]), end
    return out[0], out[1], out[2]


def find_pieces(points: np.ndarray, index: Passages) -> tuple[np.ndarray, ...]:
    """Piece, edits, start and end of every piece found in folded texts that code point 0 separates."""
    hashes = qgram_hashes(points)
    at = np.flatnonzero(index.flags[hashes >> np.uint32(32 - FLAG_BITS)])
    row = np.minimum(np.searchsorted(index.hashes, hashes[at]), max(0, len(index.hashes) - 1))
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    known = index.hashes[row] == hashes[at]
    at, row = at[known], row[known]
    times = index.starts[row + 1] - index.starts[row]
    posting = gather_runs(index.starts[row], times)
    piece = index.pieces[posting].astype(np.int64)
    # Counted from before the texts, where a piece can begin whose first characters are missing.
    before = 2 * STRETCH_CHARS
    diagonal = np.repeat(at, times) - index.places[posting] + before
    width = index.edits + 1
    # Bands of two widths that overlap by one hold every set of diagonals that the edits allow.
    band = diagonal // width[piece]
    span = len(points) + 2 * before
    keys, shared = np.unique(np.concatenate([piece * span + band, piece * span + band + 1]), return_counts=True)
    piece, band = keys // span, keys % span
    enough = shared >= index.sizes[piece] + 1 - Q * (index.edits[piece] + 1)
    piece, band = piece[enough], band[enough]
    edits, start, end = _place(index, index.firsts[piece], index.sizes[piece], points, band * width[piece] - before, 2 * width[piece])
    good = edits <= index.edits[piece]
    return piece[good], edits[good], start[good], end[good]


def find_short(points: np.ndarray, index: Passages) -> list[tuple[int, int, int, int]]:
    """Item row, start, end and edits (none) of items under EXACT_CHARS that stand in the texts as whole words."""
    border = np.concatenate([[True], (points == SPACE) | (points == 0), [True]])
    out = []
    for size, (hashes, items) in index.short.items():
        found = qgram_hashes(points, size).astype(np.int64)
        at = np.flatnonzero(border[: len(found)] & border[size + 1 : size + 1 + len(found)])
        low, high = (np.searchsorted(hashes, found[at], side=side) for side in ("left", "right"))
        item, at = items[gather_runs(low, high - low)], np.repeat(at, high - low)
        along = np.arange(size)
        same = (points[at[:, None] + along] == index.points[index.begins[item][:, None] + along]).all(1)
        out += [(i, a, a + size, 0) for i, a in zip(item[same].tolist(), at[same].tolist())]
    return out


def find_passages(points: np.ndarray, index: Passages) -> list[tuple[int, int, int, int]]:
    """Item row, start, end and edits of every place of an item in folded texts that code point 0 separates."""
    piece, edits, start, end = find_pieces(points, index)
    order = np.lexsort((end, start, index.items[piece]))
    places: list[list[int]] = []  # item, start, end, edits at most, first and last point of the item's part
    for p, k, a, b in zip(piece[order].tolist(), edits[order].tolist(), start[order].tolist(), end[order].tolist()):
        item, first, last = int(index.items[p]), int(index.firsts[p]), int(index.firsts[p] + index.sizes[p])
        old = places[-1] if places else None
        # Neighbouring pieces overlap or meet; two copies of an item in a row are two places.
        if old and old[0] == item and a <= old[2] and (a + EXACT_CHARS // 2 <= old[2] or first >= old[5]):
            old[2:] = [max(b, old[2]), old[3] + k, min(first, old[4]), max(last, old[5])]
        else:
            places.append([item, a, b, k, first, last])
    found = np.array(places, np.int64).reshape(-1, 6)
    edited = np.flatnonzero(found[:, 3])
    if len(edited):
        # Overlapping pieces count the same edits; align the whole part once.
        _, begin, _, most, first, last = found[edited].T
        whole, _, _ = _place(index, first, last - first, points, begin, most + 1)
        found[edited, 3] = np.minimum(most, whole)
    return [*map(tuple, found[:, :4].tolist()), *find_short(points, index)]


def _search(batches: Iterable[pa.RecordBatch], index: Passages) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        texts = [t.replace("\0", " ") for t in texts_of(batch).to_pylist()]
        points, at = fold("\0".join(texts))
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        ids, rows = batch["doc_id"], []
        for item, start, end, edits in find_passages(points, index):
            doc = int(np.searchsorted(starts, at[start], side="right")) - 1
            rows.append((ids[doc].as_py(), int(index.ids[item]), int(at[start] - starts[doc]), int(at[end - 1] + 1 - starts[doc]), edits))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "end", "edits"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Where benchmark passages stand in documents, with up to 6 % of their characters edited.

    `documents` has doc_id and text, `benchmark` item_id and text; other columns are dropped. Case, punctuation and
    white space do not count. Excerpts of 100 characters or more are found too. Items under 20 characters have to stand
    there unchanged, as whole words. One row per place: doc_id, item_id, start and end (code points) and edits. Null and
    empty texts match nothing; repeated documents are reported each; an empty benchmark gives no rows.
    """
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    texts = documents.select("doc_id", "text")

    def one_pass(block: int) -> DataFrame:
        # A block holds a bounded number of characters, so its index fits into every task.
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = index_passages([(r["item_id"], r["text"]) for r in part])
        return texts.mapInArrow(partial(_search, index=index), "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint")

    return reduce(DataFrame.unionAll, map(one_pass, range(blocks)))
