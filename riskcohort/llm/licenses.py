"""Licence scan: exact phrases, and short notices with a bounded number of typing errors.

A notice with at most k errors holds at least one of its k + 1 pieces unchanged.
Exact search for the pieces finds the candidates; the regex library then matches
the whole notice there within its error budget and reports where it stands.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from riskcohort.llm.text_batches import text_slices, texts_of

# Words are runs of digits, letters a-z and everything beyond ASCII.
WORD_CHARS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
NOTICES = {
    "mit": "permission is hereby granted, free of charge, to any person obtaining a copy",
    "apache": "licensed under the apache license, version 2.0",
    "gpl": "under the terms of the gnu general public license",
    "bsd": "redistribution and use in source and binary forms, with or without modification",
    "mpl": "subject to the terms of the mozilla public license",
    "cc-by": "licensed under a creative commons attribution",
}
# Share of a notice's characters that may be wrong.
ERROR_SHARE = 0.1
HITS = "array<struct<label:string,start:bigint,end:bigint,word:bigint,errors:int>>"


class Notice(NamedTuple):
    label: str
    length: int
    errors: int
    pieces: list[tuple[int, str]]  # where each piece stands, and the piece
    pattern: regex.Pattern


@cache
def _notice(label: str, text: str) -> Notice:
    errors = int(len(text) * ERROR_SHARE)
    cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
    pieces = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
    return Notice(label, len(text), errors, pieces, regex.compile(f"(?be)(?:{regex.escape(text)}){{e<={errors}}}"))


@cache
def _phrase(text: str) -> regex.Pattern:
    between = WORD_CHARS.replace("^", "") + "+"
    return regex.compile(f"(?<!{WORD_CHARS})" + between.join(text.split()) + f"(?!{WORD_CHARS})")


def find_notice(text: str, notice: Notice) -> list[tuple[int, int, int]]:
    """Start, end and number of errors of each place where the notice stands in a lower-case text."""
    windows = set()
    for offset, piece in notice.pieces:
        at = text.find(piece)
        while at >= 0:
            windows.add(max(0, at - offset - notice.errors))
            at = text.find(piece, at + 1)
    found, done = [], 0
    for start in sorted(windows):
        if start + notice.length <= done:
            continue
        m = notice.pattern.search(text, max(start, done), start + notice.length + 2 * notice.errors)
        if m:
            found.append((m.start(), m.end(), sum(m.fuzzy_counts)))
            done = m.end()
    return found


def count_words(texts: pa.Array) -> np.ndarray:
    """Words of each text, whose letters A-Z are in lower case, counted on UTF-8 bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    kind = np.zeros(257, bool)
    kind[ord("0") : ord("9") + 1] = kind[ord("a") : ord("z") + 1] = kind[128:256] = True
    inside = np.concatenate([[False], kind[data]])
    starts = inside[1:] & ~inside[:-1]
    at = offsets - offsets[0]
    first = at[:-1][np.diff(at) > 0]
    starts[first] = inside[1:][first]
    return np.diff(np.concatenate([[0], np.cumsum(starts)])[at])


def _scan(batches: Iterable[pa.RecordBatch], phrases: dict[str, str], notices: dict[str, str]) -> Iterator[pa.RecordBatch]:
    word = regex.compile(WORD_CHARS + "+")
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("word", pa.int64()), ("errors", pa.int32())]))
    for batch in text_slices(batches):
        texts = pc.ascii_lower(texts_of(batch))
        exact, fuzzy = [], []
        for text in texts.to_pylist():
            hits = [(label, *m.span(), 0) for label, p in phrases.items() if p.split()[-1] in text for m in _phrase(p).finditer(text)]
            near = [(label, *m) for label, n in notices.items() for m in find_notice(text, _notice(label, n))]
            starts = [m.start() for m in word.finditer(text)] if hits or near else []
            for out, rows in ((exact, hits), (fuzzy, near)):
                out.append([{"label": a, "start": s, "end": e, "word": max(0, bisect_right(starts, s) - 1), "errors": k} for a, s, e, k in sorted(rows, key=lambda r: (r[1], r[0]))])
        columns = [*batch.columns, pa.array(count_words(texts), pa.int64()), pa.array(exact, kind), pa.array(fuzzy, kind)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_words", "phrases", "notices"])


def find_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Add n_words, `phrases` and `notices` to every document, from its whole text with A-Z in lower case.

    `phrases` lists the places where a phrase's words stand one after the other, `notices` those where a notice stands
    with few errors: label, start and end in code points, index of the word there, and errors. Null and empty texts
    have none; columns of these names are replaced; repeated rows are scanned each.
    """
    rows = documents.drop("n_words", "phrases", "notices")
    new = [StructField("n_words", DataType.fromDDL("bigint")), *(StructField(c, DataType.fromDDL(HITS)) for c in ("phrases", "notices"))]
    return rows.mapInArrow(partial(_scan, phrases=phrases, notices=notices), StructType([*rows.schema, *new]))
