"""Row-level accept/reject rules of the extract ingest.

Each rule tags every raw row with the reason it is rejected, or null when it
is kept, using the same expressions as the cleaning operators, so the kept
rows are exactly the cleaned tables' input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcohort.functions import clinical as C

REASON = "reason"


def _first_reason(*rules: tuple[Column, str]) -> Column:
    expr = F
    for failed, reason in rules:
        expr = expr.when(failed, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def tag_rejections(name: str, raw: DataFrame) -> DataFrame:
    """The raw rows of one extract with a `reason` column (null when the row is kept)."""
    if name in ("bmi_readings", "bp_readings"):
        reason = _first_reason((C.period_year("measured_on").isNull(), "bad date"))
    elif name == "diagnosis_events":
        code = F.col("icd9_code")
        reason = _first_reason(
            (C.period_year("recorded_on").isNull(), "bad date"),
            (code.isNull() | (F.trim(code) == ""), "no code"),
            (~C.icd9_is_numeric("icd9_code"), "supplementary or external code"),
        )
    elif name == "medication_orders":
        reason = _first_reason(
            (C.period_year("dispensed_on").isNull(), "bad date"),
            (C.drug_word("drug_text").isNull(), "no drug word"),
        )
    elif name == "lab_results":
        reason = _first_reason(
            (C.period_year("sampled_on").isNull(), "bad date"),
            (C.lab_test_name("test_name").isNull(), "no test name"),
            (F.col("result_value").isNull(), "no value"),
            (F.col("result_value") == 0, "not measured"),
        )
    elif name == "demographics":
        # Extra rows of a patient are merged into the single patient row.
        order = Window.partitionBy("patient_id").orderBy(
            F.col("birth_date").asc_nulls_last(), F.col("sex_code").asc_nulls_last(), F.col("updated_at")
        )
        reason = F.when(F.row_number().over(order) > 1, F.lit("merged into patient row"))
    else:
        raise ValueError(f"no ingest rules for {name!r}")
    return raw.withColumn(REASON, reason)
