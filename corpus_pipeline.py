"""Documents to training sequences, in five stages.

Each stage takes what the one before kept: poor and toxic documents go, one
document of each group of near-duplicates stays, documents that hold benchmark
passages go, secrets are blacked out, and the rest is packed into sequences.

Null and empty texts count as poor once ratings exist. Repeated rows of a document are one document from the second
stage on. A stage without rows passes none on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcohort.llm import corpus_jobs as jobs
from riskcohort.llm.decontaminate import find_contamination
from riskcohort.llm.near_duplicates import near_duplicate_classes
from riskcohort.llm.packing import pack_documents
from riskcohort.llm.secret_scan import find_secrets, fit_secret_field, redact
from riskcohort.operators.sizing import fresh_folder


# A document goes if a benchmark passage of this many characters stands in it; shorter matches can be chance.
PASSAGE_CHARS = 50


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that most likely have the best grade."""
    graded = jobs.graded_documents(docs, jobs.table(spark, folder, "labels"))
    return graded.where(F.col("top_probability") >= jobs.SELECT_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates."""
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages. Short benchmark items, a single word say, don't make a document go."""
    hits = find_contamination(docs, jobs.table(spark, folder, "benchmark")).where(F.col("end") - F.col("start") >= PASSAGE_CHARS).select("doc_id").distinct()
    return docs.join(hits, "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret replaced by a mark and the length brought up to date."""
    found = find_secrets(docs, fit_secret_field(docs))
    clean = found.withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed into sequences of 4,096 tokens."""
    return pack_documents(docs, jobs.tokenizer_file(), jobs.END_ID)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs, out = jobs.table(spark, folder, "documents"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
