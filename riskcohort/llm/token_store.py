"""Token-id store: whole documents as ids in rANS frames, written in ascending order of document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskcohort.llm import rans
from riskcohort.llm.text_batches import text_slices, texts_of
from riskcohort.llm.token_ids import encode_documents
from riskcohort.operators.sizing import broadcast_if_small

# A frame closes at the first document end from here on; a very long document makes a longer frame.
FRAME_IDS = 2_000_000
SLICE_BYTES = 10 << 20

FRAME_SCHEMA = (
    "part int, frame int, doc_ids array<bigint>, doc_tokens array<bigint>, n_ids bigint, "
    "symbols binary, frequencies binary, states binary, positions binary, checksums binary, words binary"
)


def _frames(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, number, waiting = TaskContext.get().partitionId(), 0, []

    def frame() -> pa.RecordBatch:
        doc_ids, counts, ids = (np.concatenate(x) for x in zip(*waiting))
        coded = rans.encode(ids)
        row = [part, number, doc_ids, counts, *coded]
        names = ["part", "frame", "doc_ids", "doc_tokens", *coded._fields]
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 6]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    for batch in text_slices(batches, max_bytes=SLICE_BYTES):
        ids, counts = encode_documents(tokenizer, texts_of(batch), end_id)
        waiting.append((batch["doc_id"].to_numpy(zero_copy_only=False), counts, ids))
        if sum(len(w[2]) for w in waiting) >= FRAME_IDS:
            yield frame()
            number, waiting = number + 1, []
    if waiting:
        yield frame()


def write_token_store(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write the ids to `path` as a table of frames.

    `documents` has doc_id and text; other columns are dropped. `tokenizer` is a word-level BPE file that every
    executor can open; `end_id` closes each document. Null texts count as empty, repeated doc_ids are kept side by
    side, an empty table gives an empty store. Parts and frames follow ascending doc_id.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    frames = ordered.mapInArrow(partial(_frames, tokenizer=tokenizer, end_id=end_id), FRAME_SCHEMA)
    frames.write.option("compression", "uncompressed").parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = rans.decode(rans.Frame(**{k: row[k] for k in rans.Frame._fields})).astype("<u4")
            counts = np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(counts)
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], 4 * ends])), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends - counts), pa.array(counts), raw.cast(pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, `start` (ids of all documents before), n_tokens and `ids` (little-endian uint32).

    Frames are decoded in parallel; a damaged one raises an error.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    earlier = Window.orderBy("part", "frame").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per two million ids.
    starts = frames.select("part", "frame", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return frames.join(broadcast_if_small(starts), ["part", "frame"]).mapInArrow(
        _documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
