"""Token ids of whole texts, from a word-level BPE file of the tokenizers library.

A BPE of this kind never merges across white space, so a text's ids are the ids
of its words in a row. Each task encodes a distinct word once and looks up the
repeats; the ids equal those of encoding the text as a whole.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskcohort.llm.text_batches import gather_runs, split_words

# Words kept by a worker process; when full, the table starts afresh.
MAX_KNOWN_WORDS = 600_000
# A word of lower-case Latin letters is one pre-token that normalisation leaves alone.
PLAIN_WORD = re.compile("[a-zß-öø-ɏ]+")
# Trailing punctuation after a letter or digit is always a pre-token of its own.
WORD_AND_MARKS = r"(?s)^(?P<word>.*[\pL\pN])(?P<marks>[[:punct:]]+)$"

_encoders: dict[str, TextEncoder] = {}


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes each byte as a letter: printable Latin-1 stays, the rest follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {b: 0x100 + i for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes batches of texts; one per worker process and tokenizer file, see `encoder_for`."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.byte_letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.starts, self.lengths, self.flat = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _word_ids(self, word: str) -> list[int]:
        lower = word.lower()
        if PLAIN_WORD.fullmatch(lower):
            letters = lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.byte_letters)
            return [t.id for t in self.model.tokenize(letters)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _add(self, word: str) -> int:
        ids = self._word_ids(word)
        row, end = len(self.known), self.used + len(ids)
        if row >= len(self.starts):
            self.starts, self.lengths = np.resize(self.starts, 2 * row), np.resize(self.lengths, 2 * row)
        if end > len(self.flat):
            self.flat = np.resize(self.flat, max(2 * len(self.flat), end))
        self.starts[row], self.lengths[row], self.flat[self.used : end] = self.used, len(ids), ids
        self.used, self.known[word] = end, row
        return row

    def _rows(self, words: pa.Array) -> np.ndarray:
        """Row of each word in the table of known words, after adding the new ones."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        rows = [self._add(w) if row is None else row for w, row in zip(distinct, map(self.known.get, distinct))]
        return np.array(rows, np.int64)[coded.indices.to_numpy(zero_copy_only=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self._forget()
        words = split_words(texts)
        if not len(words.codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        marked = pc.less(pc.binary_length(pc.ascii_rtrim(words.distinct, string.punctuation)), pc.binary_length(words.distinct))
        ends_in_marks = words.distinct.filter(marked)
        parts = pc.extract_regex(ends_in_marks, WORD_AND_MARKS)
        # Special tokens such as <|name|> hold punctuation that must stay together.
        whole = pc.or_(pc.is_null(parts), pc.match_substring(ends_in_marks, "<|"))
        head = pc.replace_with_mask(words.distinct, marked, pc.if_else(whole, ends_in_marks, pc.struct_field(parts, 0)))
        rows = np.zeros((len(head), 2), np.int64)
        rows[:, 0] = self._rows(head)
        rows[marked.to_numpy(zero_copy_only=False), 1] = self._rows(pc.if_else(whole, "", pc.struct_field(parts, 1)))
        rows = rows[words.codes].ravel()
        lengths = self.lengths[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.flat[gather_runs(self.starts[rows], lengths)], np.diff(ends[2 * words.bounds])


def encoder_for(path: str) -> TextEncoder:
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def encode_documents(path: str, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several texts in a row and their counts, each text closed by `end_id` if given."""
    ids, counts = encoder_for(path).encode(texts)
    if end_id is None:
        return ids, counts
    ends = np.cumsum(counts)
    return np.insert(ids, ends, end_id).astype(np.uint32), counts + 1
