"""Jobs over a folder of text tables: each applies one operator to a whole table and returns its result.

Every job is a function (spark, folder) -> DataFrame, except the chat job, which takes the turns. Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names; every executor must have it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.llm.chat import ChatTemplate, format_conversations, learned_text, read_formatted
from riskcohort.llm.decontaminate import find_contamination
from riskcohort.llm.language import fit_languages, held_out, identify_language
from riskcohort.llm.licenses import find_licenses
from riskcohort.llm.near_duplicates import near_duplicate_classes
from riskcohort.llm.nearest import top_k, whole_vector
from riskcohort.llm.packing import pack_documents
from riskcohort.llm.quality import fit_grader, grade_documents
from riskcohort.llm.quality_rules import apply_quality_rules
from riskcohort.llm.secret_scan import find_secrets, fit_secret_field
from riskcohort.llm.token_store import read_token_store, write_token_store
from riskcohort.operators.sizing import fresh_folder

# The tokenizer file, and the id that closes every document.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
# A document is selected if its chance of the best grade is at least this.
SELECT_FROM = 0.5
# Share of each language's own documents that the limit for foreign texts may reject.
REJECT_SHARE = 0.005
# One embedding in this many is a search query.
QUERY_STEP, NEIGHBOURS, EMBEDDING_SCALE = 20, 20, 64


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the formatted text and its loss mask."""
    template = ChatTemplate()
    back = format_conversations(turns, template).select(
        "conv_id", "formatted", "valid_order", read_formatted(F.col("formatted"), template).alias("turns"), learned_text(F.col("segments"), template).alias("learned")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha(lines).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        _sha(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid_order",
    )


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the fixed patterns' spans, and all spans as text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_secret_field(documents)).select("doc_id", "secret_spans")
    base = F.filter("secret_spans", lambda s: s["kind"] != "tagged")

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("assign", "access", "hex")), _sha(_span_list(base)).alias("base_sha256"), _span_list(F.col("secret_spans")).alias("spans"))


def token_store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token-id store, read it back, and return each document's place and checksum."""
    path = fresh_folder(spark, "token-store")
    write_token_store(table(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def grade_expression() -> Column:
    """Grade from the two ratings: 0 for toxic texts, 1 for other poor ones, 2 for good ones; null without a rating."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def graded_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their expected grade and chance of the best grade, from a model fitted on the rated ones.

    Without any rating there is nothing to learn from: no document has a grade, and all have a chance of 1.
    """
    grader = fit_grader(documents, labels.select("doc_id", grade_expression().alias("grade")))
    if grader is None:
        return documents.withColumns({"expected_grade": F.lit(None).cast("double"), "top_probability": F.lit(1.0)})
    return grade_documents(documents, grader)


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and chance of the best grade of every document, and whether it is worth training on."""
    graded = graded_documents(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels"))
    selected = F.coalesce(F.col("top_probability") >= SELECT_FROM, F.lit(False)).alias("selected")
    return graded.select("doc_id", "expected_grade", "top_probability", selected)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens: one row per piece, with its checksum."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product of whole-number components, of every twentieth one."""
    rows = table(spark, folder, "embeddings").select("vec_id", whole_vector(F.col("embedding"), EMBEDDING_SCALE).alias("vector"))
    return top_k(rows, F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicate texts for every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document: counts, first and last place, labels and a score."""
    found = find_licenses(table(spark, folder, "documents").select("doc_id", "text"))

    def labels(*columns: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(c, lambda h: h["label"]) for c in columns)))), ",")

    words = F.transform("phrases", lambda h: h["word"])
    sure = F.transform("notices", lambda h: 1 - h["errors"] / (h["end"] - h["start"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "notices").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(sure), F.lit(0.0))).alias("score"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where benchmark passages stand in documents."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models that never see the held-out quarter."""
    documents = table(spark, folder, "documents")
    models = fit_languages(documents.where(~held_out(F.col("doc_id"))), reject_share=REJECT_SHARE)
    return identify_language(documents, models).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether quality rules with safe thresholds per language keep it."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    ratings = table(spark, folder, "labels").select("doc_id", good.alias("good"))
    verdicts = apply_quality_rules(table(spark, folder, "documents"), ratings, "lang")
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
