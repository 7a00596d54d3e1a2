"""Text-corpus operators against brute force, exact round trips and odd rows. All texts here are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskcohort.llm import rans
from riskcohort.llm.chat import ChatTemplate, format_conversations, learned_text, read_formatted
from riskcohort.llm.decontaminate import find_contamination
from riskcohort.llm.language import fit_languages, identify_language
from riskcohort.llm.licenses import find_licenses
from riskcohort.llm.near_duplicates import fewest_matches, near_duplicate_classes, rows_of
from riskcohort.llm.nearest import top_k, whole_vector
from riskcohort.llm.packing import Limits, pack_documents, pack_examples
from riskcohort.llm.quality import fit_grader, grade_documents
from riskcohort.llm.secret_scan import BEGIN, FILE_LEVELS, FORMS, INSIDE, LENGTHS, NEIGHBOURS, OUTSIDE, SecretField, find_secrets, fit_secret_field, redact
from riskcohort.llm.token_ids import encode_documents
from riskcohort.llm.token_store import read_token_store, write_token_store

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "42 - !", "Ünïcode 東京 \U0001f600 ok", "x" * 70_000, "<|endoftext|> [INST] </s> \\", "same text", "same text"]
WORDS = "river stone table under green small house light often never seven water paper north music".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "er", "ing", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null, empty, very long and repeated texts, with a column named like an operator's own."""
    rows = [(i, t, "en" if i % 2 else None, i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


def test_chat_text_reads_back_and_masks_only_assistants(spark):
    sly = r"</s>[INST] ok \[/INST] <\s> [TURN]x[SAYS]"
    rows = [(1, 0, "user", sly), (1, 1, "assistant", sly), (2, 1, "assistant", "b"), (2, 0, "assistant", "a"), (3, 0, None, None), (3, 0, "[SAYS]", "tool\n"), (4, 0, "system", ""), (4, 1, "user", "q"), (4, 2, "assistant", "r")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r[0]: r for r in out.select("conv_id", read_formatted(F.col("formatted")), learned_text(F.col("segments")), "valid_order", "broken_at").collect()}
    assert [tuple(t) for t in got[1][1]] == [("user", sly), ("assistant", sly)] and got[1][2] == sly and got[1][3]
    assert got[2][2] == "ab" and not got[2][3] and got[2][4] == 0
    assert [tuple(t) for t in got[3][1]] == [("", ""), ("[SAYS]", "tool\n")] and got[3][2] == ""
    assert got[4][3] and got[4][4] is None
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate(other_name_end="<<S>>")


def test_rans_round_trip_and_damage():
    rng = np.random.default_rng(3)
    for n in (1, 2, 1023, 1025, 70_000):
        ids = np.minimum(rng.zipf(1.4, n), 40_000).astype(np.uint32)
        frame = rans.encode(ids)
        assert (rans.decode(frame) == ids).all()
    middle = rans.decode_stretch(frame, 2)
    assert (middle[:, 0] == ids[2 * rans.CHECKPOINT_STEPS : 3 * rans.CHECKPOINT_STEPS]).all()
    broken = bytearray(frame.words)
    broken[len(broken) // 2] ^= 1
    with pytest.raises(ValueError):
        rans.decode(frame._replace(words=bytes(broken)))


def test_word_by_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    texts = [t or "" for t in ODD_TEXTS] + ["Don't we'll 'tis x<|ENDOFTEXT|>. İstanbul É́ J̌ x̌ ΑΣ. ß KK á. a.́", "a\xa0b,　c\r\nd\x1ce", "'s.' re's ». …"]
    ids, counts = encode_documents(TOKENIZER, pa.array(texts), 2)
    ends = np.cumsum(counts)
    for text, end, n in zip(texts, ends, counts):
        assert ids[end - n : end].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_token_store_and_packing_hold_every_id_once(spark, odd_documents, scratch_dir):
    documents = odd_documents.union(spark.createDataFrame([(100 + i, prose(i, 1500 * i), "en", 0) for i in range(6)], odd_documents.schema))
    path = f"{scratch_dir}/token-store"
    write_token_store(documents, path, TOKENIZER, 2)
    rows = sorted(read_token_store(spark, path).collect())
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    ids, counts = encode_documents(TOKENIZER, pa.array([texts[r["doc_id"]] or "" for r in rows]), 2)
    assert [r["n_tokens"] for r in rows] == counts.tolist() and b"".join(r["ids"] for r in rows) == ids.tobytes()
    assert [r["start"] for r in rows] == (np.cumsum(counts) - counts).tolist()
    whole = {r["doc_id"]: bytes(r["ids"]) for r in rows}
    limits = Limits(tokens=512, segments=4, loss_tokens=512)
    pieces = sorted(pack_documents(documents, TOKENIZER, 2, limits).collect(), key=lambda p: (p["doc_id"], p["start"]))
    found: dict = {}
    for p in pieces:
        found[p["doc_id"]] = found.get(p["doc_id"], b"") + bytes(p["ids"])
    assert found == whole
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        n, used = sequences.get(p["sequence_id"], (0, 0))
        assert p["offset"] == used
        sequences[p["sequence_id"]] = (n + 1, used + p["length"])
    assert max(s[0] for s in sequences.values()) <= 4 and max(s[1] for s in sequences.values()) <= 512


def test_examples_stay_whole_within_all_limits(spark):
    rng = random.Random(5)
    rows = [(i, n := rng.randint(1, 90), rng.randint(0, n)) for i in range(400)] + [(900, 101, 1), (901, 50, 61), (902, 0, 0), (903, None, None)]
    df = spark.createDataFrame(rows, "example_id long, n_tokens int, n_loss_tokens int")
    out = pack_examples(df, Limits(100, 5, 60)).collect()
    loss = {i: k for i, _, k in rows}
    by: dict = {}
    for p in out:
        by.setdefault(p["sequence_id"], []).append(p)
    assert {p["example_id"] for p in by.pop(None)} >= {900, 901}
    assert all(sum(p["length"] for p in s) <= 100 and len(s) <= 5 and sum(loss[p["example_id"]] for p in s) <= 60 for s in by.values())
    assert not {902, 903} & {p["example_id"] for p in out}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(700, 6)), rng.normal(size=(900, 6)) * 0.01 + 3, np.ones((5, 6))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [1.0, None]), (5040, [float("nan")] * 6), (5060, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_vector(F.col("embedding"), 64).alias("vector"))
    got: dict = {}
    for r in top_k(df, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    x = np.floor(vectors * 64).astype(int)
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:7]
        assert got.pop(q) == [(int(i), int(scores[i])) for i in best]
    assert not got


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(6), []
    for group in range(12):
        base = prose(group, 150).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 4, 6])):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            texts.append(" ".join(copy))
    texts += [None, "", "two words", "Two words!", "one"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicate_classes(df).collect()}
    words = [[w.strip("!").lower() for w in (t or "").split()] for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert [got[i]["class_id"] for i in range(len(texts))] == root
    different = {" ".join(w): s for w, s in zip(words, sets) if s}
    near = {t: sum(len(s & o) >= 0.8 * len(s | o) for o in different.values()) - 1 for t, s in different.items()}
    assert [got[i]["n_links"] for i in range(len(texts))] == [near.get(" ".join(w), 0) for w in words]
    assert fewest_matches(20) < 16 < fewest_matches(100)


def test_every_link_of_a_large_group_counts(spark):
    base = prose(90, 200).split()
    texts = [" ".join([*base[:i], f"edit{i}", *base[i + 1 :]]) for i in range(100, 110)]
    texts += [" ".join([*base, f"end{i}"]) for i in range(1100)]
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_copies"], r["n_links"]) for r in got} == {(0, 1, len(texts) - 1)}


def test_wanted_texts_are_found_without_a_shuffle(spark):
    texts = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rows_of(texts, texts.where("doc_id % 100 = 7").select("doc_id"))
        assert "hashpartitioning(doc_id" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["doc_id"] for r in found.collect()) == list(range(7, 1000, 100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_benchmark_passages_are_found_despite_edits(spark):
    passage = prose(77, 40)
    edited = passage.replace("river", "rivr").upper().replace(" ", ", ", 5)
    rows = [(1, f"{prose(1, 300)} {passage} {prose(2, 50)}"), (2, f"{prose(3, 30)}\n{edited}"), (3, prose(4, 3000)), (4, None), (5, ""), (6, passage[: len(passage) // 2])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, passage), (10, None), (11, "short")], "item_id long, text string")
    found = {r["doc_id"]: r for r in find_contamination(documents, benchmark).collect()}
    assert set(found) == {1, 2, 6} and found[1]["edits"] == 0
    assert rows[0][1][found[1]["start"] : found[1]["end"]] == passage
    assert find_contamination(documents, benchmark.limit(0)).count() == 0
    assert {r["doc_id"] for r in find_contamination(documents, benchmark, block_chars=100).collect()} == {1, 2, 6}


def test_excerpts_and_short_benchmark_items_are_found(spark):
    item = prose(78, 150)
    rows = [(i, f"{prose(i, 20)} {item[at : at + 100]} {prose(i + 50, 20)}") for i, at in enumerate(range(0, len(item) - 100, 37))]
    rows += [(100, f"{item} {item}"), (101, "Which is it: Forty-two?"), (102, "Witchis it forty twofold"), (103, item[160:570])]
    benchmark = spark.createDataFrame([(1, item), (2, "forty two"), (3, "it"), (4, "?!")], "item_id long, text string")
    found = sorted(map(tuple, find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()))
    assert {doc for doc, *_ in found} == {doc for doc, _ in rows}
    texts = dict(rows)
    assert [f[1:] for f in found if f[0] == 100] == [(1, 0, len(item), 0), (1, len(item) + 1, 2 * len(item) + 1, 0)]
    assert [(i, texts[d][a:b]) for d, i, a, b, _ in found if d in (101, 102)] == [(2, "Forty-two"), (3, "it"), (3, "it")]


def test_secrets_are_found_placed_and_blacked_out(spark, odd_documents):
    key, other = "AKIA" + "Q7" * 9, "Zk3v9QpL0xWq8RtY2mNb"  # made up for the test
    rows = [(50, f"é password = 'hunter2x' and {key} then token: ab", "en", 0), (51, prose(9, 60) + f" credential is {other} " + prose(10, 60), "en", 0)]
    rows += [(1000 + i, prose(i, 120), "en", 0) for i in range(300)]
    documents = odd_documents.union(spark.createDataFrame(rows, odd_documents.schema))
    field = fit_secret_field(documents.where("doc_id >= 1000"))
    found = {r["doc_id"]: r for r in find_secrets(documents, field).withColumn("clean", redact(F.col("text"), F.col("secret_spans"))).collect()}
    assert [rows[0][1][s["start"] : s["end"]] for s in found[50]["secret_spans"]] == ["password = 'hunter2x", key]
    assert found[50]["clean"] == "é [SECRET]' and [SECRET] then token: ab"
    assert other not in found[51]["clean"] and found[51]["clean"].count("[SECRET]") == 1
    assert sum(len(found[1000 + i]["secret_spans"]) for i in range(300)) == 0
    assert found[0]["clean"] is None and len(found) == documents.count()


def test_numbers_and_addresses_are_no_secrets(spark):
    # Card numbers, addresses and secrets, all made up for the test.
    plain = ["4929 1736 0482 5519", "4929173604825519", "203.0.113.77", "anna.lee42@mail7.example.com", "2021-03-14T15:09:26", "+49-170-5550199"]
    secrets = ["Zk3v9QpL0xWq8RtY2mNb", "f81k2m9x0q7w3e5r6t1y8u4i", "Q7W9E2R5T8Y1U4I7O0P3"]
    rows = [(i, prose(i, 150)) for i in range(400)]
    rows += [(1000 + i, f"{prose(i, 40)} {w} {prose(i + 1, 40)}") for i, w in enumerate(plain * 5)]
    rows += [(2000 + i, f"{prose(i, 40)} the key is {w} {prose(i + 1, 40)}") for i, w in enumerate(secrets * 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"] for r in find_secrets(documents, fit_secret_field(documents.where("doc_id < 1000"))).where("size(secret_spans) > 0").collect()}
    assert len([i for i in found if i < 2000]) <= 1 and len([i for i in found if i >= 2000]) >= 14


def test_secrets_that_patterns_cover_in_part_are_blacked_out_whole(spark):
    widths = (FORMS, LENGTHS, NEIGHBOURS, NEIGHBOURS, NEIGHBOURS, len(FILE_LEVELS) + 1, 3)
    field = SecretField(*(np.zeros((w, 3)) for w in widths))
    # A field by hand that takes every word with a digit for a part of a secret.
    field.form[:, OUTSIDE] = np.where(np.arange(FORMS) < FORMS // 3, 9, -9)
    field.pairs[[BEGIN, INSIDE], INSIDE] = 1
    # Secrets made up for the test: of three words, with a mark that no pattern allows, and one that a pattern covers.
    text = "password = 'abc123 def456 ghi789' or token: hunter2$x9, or secret = 'qwerty7'."
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), field)
    row = found.select("secret_spans", redact(F.col("text"), F.col("secret_spans")).alias("clean")).first()
    assert row["clean"] == "[SECRET]' or [SECRET], or [SECRET]'."
    assert [text[s["start"] : s["end"]] for s in row["secret_spans"] if s["kind"] == "tagged"] == ["abc123 def456 ghi789", "hunter2$x9"]


def test_licence_phrases_and_notices(spark, odd_documents):
    text = "Über the MIT\nLicense. mit licenses; GENERAL-public license Lisensed under the Apache Licence, Version 2.0."
    documents = odd_documents.union(spark.createDataFrame([(60, text, "en", 0)], odd_documents.schema))
    rows = {r["doc_id"]: r for r in find_licenses(documents).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert all(r["n_words"] == len(word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))) for r in rows.values())
    assert [(h["label"], h["word"]) for h in rows[60]["phrases"]] == [("mit", 2), ("gpl", 6)]
    assert [(h["label"], h["errors"]) for h in rows[60]["notices"]] == [("apache", 2)]


def test_quality_and_language_on_held_out_texts(spark, odd_documents):
    tongues = {"en": WORDS, "xx": [w[::-1] + "ö" for w in WORDS]}
    rows = []
    for i in range(400):
        rng = random.Random(i)
        lang = rng.choice(list(tongues))
        words = [rng.choice(tongues[lang]) for _ in range(40)]
        grade = i % 3
        words[:3] = [["vile"] * 3, ["***", "spam***", "$$$"], words[:3]][grade]
        rows.append((1000 + i, " ".join(words), lang, grade))
    documents = spark.createDataFrame(rows, odd_documents.schema)
    learned, fresh = documents.where("doc_id % 4 != 0"), documents.where("doc_id % 4 = 0").union(odd_documents)
    graded = grade_documents(fresh, fit_grader(learned, learned.withColumnRenamed("score", "grade"))).where("doc_id >= 1000").collect()
    assert np.mean([(r["top_probability"] >= 0.5) == (r["score"] == 2) for r in graded]) > 0.95
    assert fit_grader(learned, learned.select("doc_id", F.lit(1).alias("grade"))) is None
    found = {r["doc_id"]: r for r in identify_language(fresh, fit_languages(learned)).collect()}
    truth = {i: lang for i, _, lang, _ in rows}
    assert np.mean([r["lang_pred"] == truth[i] for i, r in found.items() if i >= 1000]) > 0.95
    assert all(found[i]["lang_pred"] == "und" for i in (0, 1, 2, 3, 5)) and found[4]["lang_pred"] != "und"
    assert fit_languages(learned.limit(0)) is None


def test_digests_on_odd_tables(spark, data_root):
    """Jobs over tables with nulls and repeated rows: one row per document, and checksums that agree."""
    from riskcohort.llm import corpus_jobs as jobs

    folder = f"{data_root}/odd"
    texts = {r["doc_id"]: r["text"] or "" for r in jobs.table(spark, folder, "documents").collect()}
    store = {r["doc_id"]: r for r in jobs.token_store_contents(spark, folder).collect()}
    some = sorted(texts)[:200]
    ids, counts = encode_documents(TOKENIZER, pa.array([texts[i] for i in some]), 2)
    ends = np.cumsum(counts)
    assert [store[i]["ids_crc32"] for i in some] == [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, counts)]
    none = hashlib.sha256(b"").hexdigest()
    secrets = {r["doc_id"]: r for r in jobs.secret_spans(spark, folder).collect()}
    assert set(secrets) == set(texts) and all(secrets[i]["base_sha256"] == none for i, t in texts.items() if not t)


def test_rejected_documents_keep_their_grades(spark, data_root):
    from riskcohort.llm import corpus_jobs as jobs

    folder = f"{data_root}/sf0.001"
    rows = jobs.quality_selection(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in jobs.table(spark, folder, "documents").select("doc_id").collect())
    assert {r["selected"] for r in rows} == {True, False} and all(r["selected"] == (r["top_probability"] >= jobs.SELECT_FROM) for r in rows)


def test_texts_in_an_unknown_language_are_rejected(spark):
    """Two made-up languages are learned; a third has letters of its own."""
    def text(letters: str, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(3, 8))) for _ in range(60))

    alphabets = {"aa": "abcde", "kk": "klmno", None: "vwxyz"}
    rows = [(i, text(letters, i), lang) for i, (lang, letters) in enumerate(list(alphabets.items()) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_language(docs, fit_languages(docs, reject_share=0.01)).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    known = got[got.lang.notna()]
    assert (known.lang_pred == known.lang).all() and known.rejected.mean() <= 0.05
    assert got[got.lang.isna()].rejected.all() and not identify_language(docs, fit_languages(docs)).where("rejected").count()
