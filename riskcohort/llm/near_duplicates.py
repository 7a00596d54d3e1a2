"""Near-duplicate texts: a Jaccard join on word shingles with Bayesian pruning.

MinHash bands propose pairs. Their MinHash values are compared a few at a time;
a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below a tolerance. The rest is verified exactly on
the whole texts.

Groups of copies never become rows of pairs. Equal texts are one text from the
start. All members of a band bucket are compared with each other inside tasks,
block by block, and each text's number of links and one link into its class come
out. A pair counts in the first band that it shares only. Signatures alone are
compared first; shingles travel only for texts that still have a likely partner.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcohort.llm.text_batches import split_words, text_slices, texts_of
from riskcohort.operators.sizing import ScratchTables

SHINGLE, SIMILARITY = 5, 0.8
# 20 bands of 5 values propose a pair of similarity 0.8 with probability 0.9996.
BANDS, BAND_VALUES = 20, 5
VALUES = BANDS * BAND_VALUES
# MinHash values per comparison step, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 20, 1e-4
# Members of a bucket, and shingles in them, that make up a block.
BLOCK, BLOCK_SHINGLES = 500, 1_000_000
# Different shingles that one step counts in all members of two blocks.
COUNTED = 4096
# Text bytes that a step works on; its arrays take about 40 times as much.
STEP_BYTES = 2 << 20
# Slots of the bitmap of wanted documents, 16 MB in all.
SLOTS = 1 << 27
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_MIX = np.random.default_rng(20).integers(1, 1 << 63, (VALUES, 2), dtype=np.uint64) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the word shingles of each text in a row, their owners, and a hash of each text's word sequence.

    Words are in lower case without the marks around them. Texts of fewer than five words are one shingle; texts
    without words have none and hash to 0.
    """
    words, n = split_words(texts), len(texts)
    bare = pc.utf8_lower(pc.ascii_trim(words.distinct, MARKS))
    filled = (pc.binary_length(bare).to_numpy(zero_copy_only=False) > 0)[words.codes]
    hashed = pd.util.hash_array(bare.to_numpy(zero_copy_only=False)).astype(np.uint64)[words.codes[filled]]
    owner = words.owner()[filled]
    count = np.bincount(owner, minlength=n)
    first = np.cumsum(count) - count
    place = np.arange(len(owner)) - first[owner]
    spot = (hashed ^ (place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spot ^ (spot >> np.uint64(32)), dtype=np.uint64)])
    sequence = (sums[first + count] - sums[first]).view(np.int64)
    out = hashed.copy()
    for k in range(1, SHINGLE):
        out[: len(out) - k] = out[: len(out) - k] * np.uint64(0x100000001B3) + hashed[k:]
    out ^= out >> np.uint64(29)
    whole = count >= SHINGLE
    keep = whole[owner] & (place <= count[owner] - SHINGLE)
    short = np.flatnonzero(~whole & (count > 0))
    all_hashes, all_owners = np.concatenate([out[keep], sequence[short].view(np.uint64)]), np.concatenate([owner[keep], short])
    order = np.argsort(all_owners, kind="stable") if len(short) else slice(None)
    return all_hashes[order], all_owners[order], sequence


def signatures(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """MinHash values per text, (n, VALUES) uint32; texts without shingles get the largest value everywhere."""
    out = np.full((n, VALUES), np.iinfo(np.uint32).max, np.uint32)
    if len(hashes):
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        rows = owners[starts]
        for k, (a, b) in enumerate(_MIX):
            out[rows, k] = np.minimum.reduceat(((hashes * a + b) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=STEP_BYTES):
        hashes, owners, sequence = shingles(texts_of(batch))
        values = signatures(hashes, owners, batch.num_rows)
        count = np.bincount(owners, minlength=batch.num_rows)
        rows = pa.array([v.tobytes() if c else None for v, c in zip(values, count)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sequence), pa.array(count, pa.int64()), rows], ["doc_id", "sequence", "n", "values"])


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per text and band; texts with the same key share a bucket."""
    values = values.reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.full(values.shape[:2], 7, np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_VALUES):
        keys = (keys ^ values[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes = (pa.array(np.repeat(batch[c].to_numpy(), BANDS)) for c in ("doc_id", "n"))
        yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(band_keys(_values(batch["values"])).ravel())], ["doc_id", "n", "band"])


def fewest_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """Fewest equal MinHash values, of those compared, with which a pair stays.

    Under a uniform prior, P(similarity >= s | m of n equal) is the chance of at most m hits in n + 1 draws of chance s.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def likely(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of two signature tables stay when their values are compared a few at a time."""
    alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for stop in range(STEP, VALUES + 1, STEP):
        part = slice(stop - STEP, stop)
        equal = equal + (left[alive, part] == right[alive, part]).sum(1)
        stay = equal >= fewest_matches(stop)
        alive, equal = alive[stay], equal[stay]
    return alive


def _values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, VALUES)


def shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of `left` has in common with each one of `right`."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of a single text is shared with none.
    number = np.cumsum(times > 1) - 1
    often = times[column] > 1
    owner, column = owner[often], number[column[often]]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(number[-1]) + 1, COUNTED):
        part = (column >= start) & (column < start + COUNTED)
        has = np.zeros((len(sets), min(COUNTED, int(number[-1]) + 1 - start)), np.float32)
        has[owner[part], column[part] - start] = 1
        both += has[left] @ has[right].T
    return both.astype(np.int64)


def _likely_pairs(members: pa.Table, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of both blocks, and the places in them of the pairs that share no band before this one and may be similar."""
    block, (band, first, second) = members["block"].to_numpy(), (members[c][0].as_py() for c in ("band", "first", "second"))
    keys = band_keys(values)
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    fresh = np.triu(np.ones((len(left), len(right)), bool), 1) if first == second else np.ones((len(left), len(right)), bool)
    for k in range(int(np.flatnonzero(keys[0] == band)[0])):
        fresh &= keys[left, k][:, None] != keys[right, k]
    a, b = np.nonzero(fresh)
    stay = [start + likely(values[left[a[start : start + VALUES * BLOCK]]], values[right[b[start : start + VALUES * BLOCK]]]) for start in range(0, len(a), VALUES * BLOCK)]
    stay = np.concatenate([*stay, np.zeros(0, np.int64)])
    return left, right, a[stay], b[stay]


def _with_partner(members: pa.Table) -> pa.Table:
    """The members of two blocks of a bucket that are part of a likely pair."""
    left, right, a, b = _likely_pairs(members, _values(members["values"]))
    return members.drop_columns("values").take(np.unique(np.concatenate([left[a], right[b]])))


def _links(members: pa.Table) -> pa.Table:
    """Links between the texts of two blocks of a bucket that share no band before this one.

    One row per linked text: how many links it has, and the smallest id that they connect it to.
    """
    ids = members["doc_id"].to_numpy()
    left, right, a, b = _likely_pairs(members, _values(members["values"]))
    if len(a):
        sets = [np.frombuffer(x, np.uint64) for x in members["shingles"].to_pylist()]
        size = np.array([len(x) for x in sets])
        both = shared_shingles(sets, left, right)[a, b]
        a, b = left[a], right[b]
        similar = both >= SIMILARITY * (size[a] + size[b] - both)
        a, b = a[similar], b[similar]
    links = np.bincount(np.concatenate([a, b]), minlength=len(ids))
    root, old = ids.copy(), None
    while old is None or (root != old).any():
        old = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
    linked = links > 0
    return pa.table({"id": ids[linked], "near": root[linked], "links": links[linked]})


def _distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and their owners."""
    hashes, owners, _ = shingles(texts)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], owners[new]


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=STEP_BYTES):
        hashes, owners = _distinct_shingles(texts_of(batch))
        ends = np.cumsum(np.bincount(owners, minlength=batch.num_rows))
        rows = [hashes[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "shingles"])


def rows_of(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a table whose doc_id is among `ids`, and a few others whose hash is the same.

    A broadcast bitmap of hashed ids, of bounded size, tells them. No row is shuffled; an exact join is left to the caller,
    after a step that makes rows smaller or drops columns. Right here, Spark would do that join first, on all texts.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) + 1
    part, place = F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot)
    bitmap = ids.select(part, place.alias("place")).groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    hit = F.getbit(byte, (F.col("place") % 8).cast("int")) == 1
    return table.select("*", part, place.alias("place")).join(F.broadcast(bitmap), "part").where(hit).drop("part", "place", "bits")


def smallest_member(links: DataFrame, scratch: ScratchTables, rounds: int | None = None) -> DataFrame:
    """(id, root) for every end of a link, where root is the smallest id it is connected to.

    Each round links both ends of an edge to the smaller root and then follows roots one step, so chains shorten by
    half or more. With `rounds`, stop early: ids that share a root are connected, but not all connected ones share it.
    """
    edges = scratch.put(links.selectExpr("inline(array(struct(a id, b other), struct(b id, a other)))").distinct())
    roots = scratch.put(edges.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("root")))
    done = 0
    while rounds is None or done < rounds:
        near = edges.join(roots.select(F.col("id").alias("other"), F.col("root").alias("near")), "other").groupBy("id").agg(F.min("near").alias("near"))
        lower = roots.join(near, "id").select("id", F.least("root", "near").alias("next"), F.col("root").alias("old"))
        jump = roots.select(F.col("id").alias("next"), F.col("root").alias("far"))
        new = scratch.put(lower.join(jump, "next", "left").select("id", F.least("next", F.coalesce("far", "next")).alias("root"), "old"))
        scratch.drop(roots)
        roots, done = new, done + 1
        if not new.where("root != old").limit(1).count():
            break
    scratch.drop(edges)
    return roots.select("id", "root")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_copies and n_links.

    Documents whose five-word shingles have a Jaccard similarity of 0.8 or more, directly or through others, share a
    class; class_id is the smallest doc_id in it. `n_copies` counts the documents with the same words in the same
    order, itself included. `n_links` counts the different texts that have this similarity with the text itself; copies
    of one text count once. Texts without words, null ones included, are alone. `documents` has doc_id and text; other
    columns are dropped; repeated rows give repeated results.
    """
    scratch = ScratchTables(documents.sparkSession)
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    sketches = scratch.put(texts.mapInArrow(_sketch, "doc_id bigint, sequence bigint, n bigint, values binary"))
    copies = sketches.where("n > 0").groupBy("sequence", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    firsts = sketches.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    single = scratch.put(firsts.select("doc_id", "n", "values"))

    bands = single.mapInArrow(_buckets, "doc_id bigint, n bigint, band bigint")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).alias("blocks")
    buckets = bands.groupBy("band").agg(F.count("*").alias("size"), blocks).where("size > 1").drop("size")
    members = scratch.put(bands.join(buckets, "band").select("doc_id", "band", "blocks", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    paired = members.select("*", other).select("doc_id", "band", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    values, pair = single.drop("n"), ["band", "first", "second"]
    hopeful = scratch.put(paired.join(values, "doc_id").groupBy(*pair).applyInArrow(_with_partner, paired.schema))
    sets = rows_of(texts, hopeful.select("doc_id")).mapInArrow(_shingle_sets, "doc_id bigint, shingles binary").dropDuplicates(["doc_id"])
    links = scratch.put(hopeful.join(values, "doc_id").join(sets, "doc_id").groupBy(*pair).applyInArrow(_links, "id bigint, near bigint, links bigint"))
    classes = smallest_member(links.where("id != near").select(F.col("near").alias("a"), F.col("id").alias("b")), scratch)
    degree = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("n_links"))

    grouped = copies.join(classes.select(F.col("id").alias("first"), "root"), "first", "left").join(degree, "first", "left")
    result = scratch.put(
        sketches.select("doc_id", "sequence", "n").join(grouped, ["sequence", "n"], "left").select(
            "doc_id",
            F.coalesce("root", "first", "doc_id").alias("class_id"),
            F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )
    scratch.drop(*(t for t, _ in scratch.tables if t is not result))
    return result
