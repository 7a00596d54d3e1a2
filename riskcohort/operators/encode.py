"""Encoding of categorical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most categories a column may have before one-hot encoding refuses it.
MAX_CATEGORIES = 1000


def one_hot(df: DataFrame, column: str, categories: list | None = None) -> DataFrame:
    """Replace `column` by one 0/1 column `<column>_<value>` per category; none is dropped.

    Null matches no category. Without `categories`, the distinct values are
    read first and must number at most MAX_CATEGORIES.
    """
    if categories is None:
        values = df.select(column).where(F.col(column).isNotNull()).distinct().limit(MAX_CATEGORIES + 1).collect()
        if len(values) > MAX_CATEGORIES:
            raise ValueError(f"{column} has more than {MAX_CATEGORIES} categories")
        categories = sorted(r[0] for r in values)
    others = [c for c in df.columns if c != column]
    flags = [
        F.coalesce((F.col(column) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{column}_{v}") for v in categories
    ]
    return df.select(*others, *flags)
