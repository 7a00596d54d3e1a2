"""Order-free merging of change rows into a keyed master table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_time(value: str) -> str:
    """Column that holds when a value of the master table was set."""
    return f"{value}_at"


def merge_changes(master: DataFrame | None, changes: DataFrame, key: str, values: list[str], time_col: str) -> DataFrame:
    """Apply change rows to a master table keyed by `key`.

    Each value becomes the non-null value with the latest time (a null never
    overwrites; the greater value wins on equal times) and the time column the
    latest time. The master keeps the time of every single value, so the merge
    is associative, commutative and idempotent: applying a batch twice or
    batches in any order gives the same table.
    """
    rows = changes.select(key, *values, time_col, *[F.when(F.col(v).isNotNull(), F.col(time_col)).alias(value_time(v)) for v in values])
    if master is not None:
        rows = master.select(rows.columns).unionByName(rows)

    def latest(value: str):
        return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(value_time(value)).alias("t"), F.col(value).alias("v"))))

    best = rows.groupBy(key).agg(*[latest(v).alias(f"_{v}") for v in values], F.max(time_col).alias(time_col))
    return best.select(key, *[F.col(f"_{v}.v").alias(v) for v in values], time_col, *[F.col(f"_{v}.t").alias(value_time(v)) for v in values])
