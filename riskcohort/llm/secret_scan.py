"""Secret scan: fixed patterns, and a linear-chain conditional random field over words.

The field tags each word as outside, begin or inside of a secret. A word's
evidence comes from its shape, its neighbours and how much of the file looks
like code; the tags are decoded by Viterbi. It is fitted on windows of the
corpus into which made-up secrets are put, and numbers and addresses that only
look like secrets.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from riskcohort.llm.text_batches import split_words, text_slices, texts_of

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_CHARS = 6
PATTERNS = {"access": re.compile("AKIA[A-Z0-9]{16,}"), "hex": re.compile("[0-9a-f]{24,}")}
KINDS = ("assign", *PATTERNS, "tagged")
SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
NEIGHBOURS = 512
FILE_LEVELS = (0.02, 0.1, 0.3)
# The field is fitted on a few windows each of about this many documents, chosen by hash.
SAMPLE_DOCUMENTS = 1_500
WINDOW, WINDOWS = 40, 3
ROUNDS, RATE, SHRINK = 80, 0.2, 2e-4
CUES = ("password", "passwd", "pwd", "secret", "token", "key", "api_key", "apikey", "credential", "credentials", "auth", "bearer", "authorization", "private_key", "access_key", "client_secret")
SECRET_CHARS = re.compile("[A-Za-z0-9+/_.=-]{6,}")
WRAPPING = "\"'`,;:()[]{}<> \n"

_CLASSES = np.zeros(256, np.int8)  # of bytes: 1 digit, 2 lower, 3 upper, 4 marks that secrets hold
_CLASSES[np.frombuffer(b"0123456789", np.uint8)] = 1
_CLASSES[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)] = 2
_CLASSES[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = 3
_CLASSES[np.frombuffer(b"+/_=-", np.uint8)] = 4
FORMS, LENGTHS = 3 * 3 * 2 * 2, 6 * 4
FEATURES = ("form", "length", "before", "second", "after", "file")


def word_shapes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shape of each word: its form (digits, mix of cases, marks, other letters), its length with digits (or nothing but digits and marks), and whether it has digits."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    count = {k: np.diff(np.concatenate([[0], np.cumsum(_CLASSES[data] == k)])[offsets]) for k in (1, 2, 3, 4)}
    size = np.diff(offsets)
    length = np.searchsorted((6, 12, 16, 24, 36), size, side="right")
    digits = np.where(count[1] == 0, 0, np.where(count[1] * 5 < size, 1, 2))
    cases = np.where((count[2] > 0) & (count[3] > 1), 2, np.where(count[3] > 1, 1, 0))
    plain = (sum(count.values()) + 4 < size) & (size > 0)
    numeric = np.where((digits > 0) & (count[2] + count[3] == 0), 3, digits)
    return ((digits * 3 + cases) * 2 + (count[4] > 0)) * 2 + plain, length * 4 + numeric, count[1] > 0


def neighbour_buckets(words: pa.Array) -> np.ndarray:
    """Hash of each word as its neighbours see it: letters in lower case, or the marks if there are none."""
    bare = pc.ascii_lower(pc.ascii_trim(words, "\"'.,:;=()[]{}<>"))
    seen = pc.if_else(pc.equal(pc.binary_length(bare), 0), words, bare)
    return (pd.util.hash_array(seen.to_numpy(zero_copy_only=False)) % NEIGHBOURS).astype(np.int64)


class SecretField(NamedTuple):
    """Weights per tag: of the word's form and length, two words before, one after, the file; and of tag pairs."""

    form: np.ndarray
    length: np.ndarray
    before: np.ndarray
    second: np.ndarray
    after: np.ndarray
    file: np.ndarray
    pairs: np.ndarray

    def evidence(self, *features: np.ndarray) -> np.ndarray:
        return sum(weights[values] for weights, values in zip(self, features))

    def decode(self, evidence: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Best tags of texts in a row that begin at `starts`.

        Where "outside" leads by more than any change of two tag pairs can make up, it is part of every best path.
        The words between such places are decoded by themselves; this changes no result.
        """
        slack = 2 * (self.pairs.max() - self.pairs.min())
        open_words = np.flatnonzero(evidence[:, OUTSIDE] - evidence[:, 1:].max(1) <= slack)
        tags = np.zeros(len(evidence), np.int8)
        if not len(open_words):
            return tags
        cut = (np.diff(open_words) > 1) | (np.searchsorted(starts, open_words[1:], "right") != np.searchsorted(starts, open_words[:-1], "right"))
        first = np.isin(open_words, starts)
        last = np.isin(open_words + 1, starts) | (open_words + 1 == len(evidence))
        pairs = self.pairs.tolist()
        for run in np.split(np.arange(len(open_words)), np.flatnonzero(cut) + 1):
            at = open_words[run]
            score = [e if first[run[0]] else e + pairs[OUTSIDE][t] for t, e in enumerate(evidence[at[0]].tolist())]
            back = []
            for row in evidence[at[1:]].tolist():
                best = [max((0, 1, 2), key=lambda s, t=t: score[s] + pairs[s][t]) for t in (0, 1, 2)]
                score = [score[best[t]] + pairs[best[t]][t] + row[t] for t in (0, 1, 2)]
                back.append(best)
            if not last[run[-1]]:
                score = [s + pairs[t][OUTSIDE] for t, s in enumerate(score)]
            tag = max((0, 1, 2), key=score.__getitem__)
            for i in range(len(at) - 1, -1, -1):
                tags[at[i]] = tag
                tag = back[i - 1][tag] if i else tag
        return tags


def _features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Words, and per word its form, length, neighbour buckets and the file's level."""
    words = split_words(texts)
    form, length, digits = word_shapes(words.distinct)
    bucket = neighbour_buckets(words.distinct)[words.codes]
    owner = words.owner()
    level = np.searchsorted(FILE_LEVELS, np.bincount(owner, digits[words.codes], len(texts)) / np.maximum(np.diff(words.bounds), 1), side="right")
    padded = np.concatenate([[0, 0], bucket, [0]])
    before, second, after = padded[1:-2].copy(), padded[:-3].copy(), padded[3:].copy()
    starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[starts] = second[starts] = 0
    second[np.minimum(starts + 1, len(bucket) - 1)] = 0
    after[starts[1:] - 1] = 0
    return words, form[words.codes], length[words.codes], before, second, after, level[owner]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns, leftmost and non-overlapping per kind, by start."""
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_CHARS]
    for kind, pattern in PATTERNS.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def made_up_secret(rng: random.Random) -> list[str]:
    """Words of an invented secret with what stands around it, and the secret's words wrapped in a list of their own."""
    letters = rng.choice(("0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    words = ["".join(rng.choices(letters, k=rng.randint(14, 48))) for _ in range(rng.choice((1, 1, 1, 1, 2, 3)))]
    quote = rng.choice(("", '"', "'"))
    words[0], words[-1] = quote + words[0], words[-1] + quote
    cue = rng.choice(CUES)
    lead = rng.choice(([cue, "="], [cue + ":"], [cue], [cue, "is"], [cue, ":"], []))
    return [*lead, words]


def made_up_number(rng: random.Random) -> list[str]:
    """Words of an invented card or phone number, network or mail address, date, or order number: none of them is a secret."""

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def name() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 10)))

    card = [digits(4) for _ in range(4)]
    number = rng.choice((
        ["".join(card)], ["-".join(card)], card, [".".join(str(rng.randint(1, 254)) for _ in range(4))],
        [f"{name()}.{digits(2)}@{name()}{digits(1)}.{name()}.com"], [f"{name()}@{name()}.org"], [f"https://{name()}.com/{name()}/{digits(5)}"],
        [f"+{digits(2)}-{digits(3)}-{digits(7)}"], [f"20{digits(2)}-0{rng.randint(1, 9)}-1{digits(1)}T1{digits(1)}:{digits(2)}:00"], [f"{name().upper()}-{digits(8)}"], [digits(rng.randint(6, 20))],
    ))
    return [*rng.choice(([], [], ["number"], ["card"], ["address:"], ["id"], ["order"], ["date:"], ["is"], ["contact", "is"])), *number]


def _window_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few windows of words per document; every other one gets a made-up secret, and every other one something that looks like one."""
    for batch in text_slices(batches):
        texts, tags = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist() * WINDOWS, texts_of(batch).to_pylist() * WINDOWS):
            rng = random.Random(doc_id * WINDOWS + len(texts) // batch.num_rows)
            words = re.split("[ \n]", text)
            at = rng.randrange(max(1, len(words) - WINDOW))
            words = words[at : at + WINDOW]
            if rng.random() < 0.5:
                place = rng.randint(0, len(words))
                words[place:place] = made_up_number(rng)
            marks = [OUTSIDE] * len(words)
            place = rng.randint(0, len(words))
            if rng.random() < 0.5:
                for word in reversed(made_up_secret(rng)):
                    new = word if isinstance(word, list) else [word]
                    words[place:place] = new
                    marks[place:place] = [BEGIN, *[INSIDE] * (len(new) - 1)] if isinstance(word, list) else [OUTSIDE]
            else:
                line, ends = " ".join(words), np.cumsum([len(w) + 1 for w in words])
                for kind, start, end in base_spans(line):  # what the patterns know is a secret here too
                    inner = end - 1 if kind == "assign" else start
                    marks[int(np.searchsorted(ends, inner, side="right"))] = BEGIN
            texts.append(" ".join(words))
            tags.append(marks)
        _, *features = _features(pa.array(texts, pa.string()))
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in tags])]).astype(np.int32)
        columns = [pa.ListArray.from_arrays(bounds, pa.array(np.asarray(x, np.int32))) for x in (*features, np.concatenate(tags))]
        yield pa.RecordBatch.from_arrays(columns, [*FEATURES, "tag"])


def fit_secret_field(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SecretField | None:
    """Fit the field on windows of about `sample` documents (doc_id, text); None if there is no text."""
    rows = documents.select("doc_id", "text").where("text is not null and doc_id is not null")
    share = min(1.0, sample / max(1, rows.select("doc_id").count()))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = chosen.mapInArrow(_window_rows, ", ".join(f"{c} array<int>" for c in (*FEATURES, "tag"))).toArrow()
    if not found.num_rows:
        return None
    size = pc.list_value_length(found["file"]).to_numpy()
    steps = int(size.max())
    inside = np.arange(steps)[None, :] < size[:, None]

    def grid(name: str) -> np.ndarray:
        out = np.zeros(inside.shape, np.int64)
        out[inside] = found[name].combine_chunks().flatten().to_numpy()
        return out

    return fit_field([grid(c) for c in FEATURES], grid("tag"), inside)


def fit_field(features: list[np.ndarray], tags: np.ndarray, inside: np.ndarray) -> SecretField:
    """Maximum likelihood by Adam; expected tag counts come from the forward-backward pass over all windows at once."""
    widths = (FORMS, LENGTHS, NEIGHBOURS, NEIGHBOURS, NEIGHBOURS, len(FILE_LEVELS) + 1)
    weights = [np.zeros((w, 3)) for w in widths] + [np.zeros((3, 3))]
    first = [np.zeros_like(w) for w in weights]
    second = [np.zeros_like(w) for w in weights]
    n, steps = tags.shape
    gold = np.eye(3)[tags] * inside[:, :, None]
    both = inside[:, 1:]
    gold_pairs = np.zeros((3, 3))
    np.add.at(gold_pairs, (tags[:, :-1][both], tags[:, 1:][both]), 1)
    for turn in range(1, ROUNDS + 1):
        evidence = sum(w[f] for w, f in zip(weights, features))
        pairs = np.exp(weights[-1])
        local = np.exp(evidence - evidence.max(2, keepdims=True))
        ahead, behind = np.ones((n, steps, 3)), np.ones((n, steps, 3))
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
        for t in range(1, steps):
            new = (ahead[:, t - 1] @ pairs) * local[:, t]
            ahead[:, t] = new / new.sum(1, keepdims=True)
        expected_pairs = np.zeros((3, 3))
        for t in range(steps - 2, -1, -1):
            right = local[:, t + 1] * behind[:, t + 1]
            new = np.where(both[:, t, None], right @ pairs.T, 1.0)
            behind[:, t] = new / new.sum(1, keepdims=True)
            joint = ahead[:, t, :, None] * pairs * right[:, None, :]
            expected_pairs += (joint / joint.sum((1, 2), keepdims=True))[both[:, t]].sum(0)
        belief = ahead * behind
        wrong = (belief / belief.sum(2, keepdims=True)) * inside[:, :, None] - gold
        slopes = [np.stack([np.bincount(f.ravel(), wrong[:, :, k].ravel(), w) for k in range(3)], 1) for f, w in zip(features, widths)]
        slopes.append(expected_pairs - gold_pairs)
        for i, slope in enumerate(slopes):
            slope = slope / n + SHRINK * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            weights[i] = weights[i] - RATE * (first[i] / (1 - 0.9**turn)) / (np.sqrt(second[i] / (1 - 0.99**turn)) + 1e-8)
    return SecretField(*weights)


def _tagged_spans(texts: pa.Array, field: SecretField) -> dict[int, list[tuple[str, int, int]]]:
    """Spans of tagged words by text, without the quotes, brackets and stops around them."""
    words, *features = _features(texts)
    if not len(words.codes):
        return {}
    starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    tags = field.decode(field.evidence(*features), starts)
    out: dict[int, list[tuple[str, int, int]]] = {}
    begins = np.flatnonzero((tags == BEGIN) | ((tags == INSIDE) & (np.concatenate([[OUTSIDE], tags[:-1]]) == OUTSIDE)))
    if not len(begins):
        return out
    length = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(length[words.codes] + 1)
    for begin in begins.tolist():
        text = int(np.searchsorted(words.bounds, begin, side="right")) - 1
        last = begin
        while last + 1 < words.bounds[text + 1] and tags[last + 1] == INSIDE:
            last += 1
        base = int(ends[words.bounds[text] - 1]) if words.bounds[text] else 0
        start, end = int(ends[begin] - length[words.codes[begin]] - 1) - base, int(ends[last]) - 1 - base
        tagged = texts[text].as_py()[start:end]
        if SECRET_CHARS.search(tagged):
            end = start + len(tagged.rstrip(WRAPPING + "."))
            out.setdefault(text, []).append(("tagged", start + len(tagged) - len(tagged.lstrip(WRAPPING)), end))
    return out


def _covered(span: tuple[str, int, int], others: list[tuple[str, int, int]]) -> bool:
    """Whether the other spans, in order of their starts, hold every character of this one."""
    _, at, end = span
    for _, start, stop in others:
        if start <= at:
            at = max(at, stop)
    return at >= end


def _find(batches: Iterable[pa.RecordBatch], field: SecretField | None) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = texts_of(batch)
        tagged = _tagged_spans(texts, field) if field else {}
        found = []
        for i, text in enumerate(texts.to_pylist()):
            spans = base_spans(text)
            # The field adds what the patterns missed, also the rest of a secret that they cover in part.
            new = [t for t in tagged.get(i, ()) if not _covered(t, spans)]
            spans = sorted(spans + new, key=lambda s: (s[1], KINDS.index(s[0]))) if new else spans
            found.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secret_spans"])


def find_secrets(documents: DataFrame, field: SecretField | None) -> DataFrame:
    """Add `secret_spans` to every document: kind, start and end (exclusive, in code points) of each secret, by start.

    Spans of kind "tagged" can overlap those of the fixed patterns. The whole text is scanned. Without a field only the fixed patterns are used. Null and empty texts have no spans;
    a column of that name is replaced; repeated rows are scanned each.
    """
    rows = documents.drop("secret_spans")
    schema = StructType([*rows.schema, StructField("secret_spans", DataType.fromDDL(SPAN))])
    return rows.mapInArrow(partial(_find, field=field), schema)


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by `mark`; overlapping spans become one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("bigint").alias("at"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        done = F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], before, F.lit(mark)))
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substr(text, (s["at"] + 1).cast("int"))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
