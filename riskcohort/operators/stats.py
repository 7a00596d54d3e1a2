"""Distributed order statistics that never gather a whole group into one task.

* `exact_quantiles` brackets each target rank with `percentile_approx`, then
  ranks only the distinct values inside the bracket.
* `running_sums` computes per-group cumulative sums in a sort order in two
  levels: totals per bucket, offsets over the (few) buckets of a group, then
  a window inside each bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ACCURACY = 100_000


def _bracket_probs(probs: list[float], accuracy: int) -> tuple[list[float], list[float]]:
    margin = 4.0 / accuracy
    return [max(0.0, p - margin) for p in probs], [min(1.0, p + margin) for p in probs]


def _ranks_for(prob: float, n: Column) -> tuple[Column, Column, Column]:
    """0-based lower and upper order-statistic ranks and the interpolation weight."""
    pos = F.lit(prob) * (n - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    return lo, hi, pos - lo


def _quantiles_in_brackets(values: DataFrame, brackets: DataFrame, group_cols: list[str], k: int, probs: list[float]) -> DataFrame:
    """Exact quantiles from each group's brackets of candidate values.

    `_brackets` holds (i, lo, hi): one range per quantile, or a single range 0 that serves all.
    """
    value = F.col("_v")
    joined = values.join(brackets, group_cols)
    below = joined.groupBy(*group_cols).agg(*[F.sum((value < F.get("_brackets", F.lit(i))["lo"]).cast("long")).alias(f"_below{i}") for i in range(k)])
    hit = F.filter("_brackets", lambda b: (value >= b["lo"]) & (value <= b["hi"]))
    inside = joined.select(*group_cols, "_v", F.explode(F.transform(hit, lambda b: b["i"])).alias("_i")).groupBy(*group_cols, "_i", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_cols, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_end", F.sum("_c").over(w))
    inside = inside.join(below, group_cols).join(brackets.select(*group_cols, "_n", F.size("_brackets").alias("_ranges")), group_cols)
    start_at = F.array(*[F.coalesce(f"_below{i}", F.lit(0)) for i in range(k)])[F.col("_i")]
    start, end = start_at + F.col("_end") - F.col("_c"), start_at + F.col("_end") - 1
    aggs = []
    for i, p in enumerate(probs):
        lo, hi, _ = _ranks_for(p, F.col("_n"))
        own = (F.col("_ranges") == 1) | (F.col("_i") == i)
        aggs.append(F.max(F.when(own & (start <= lo) & (lo <= end), value)).alias(f"_vlo{i}"))
        aggs.append(F.max(F.when(own & (start <= hi) & (hi <= end), value)).alias(f"_vhi{i}"))
    return inside.groupBy(*group_cols, "_n").agg(*aggs)


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: list[float],
    names: list[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    few_groups: bool = False,
) -> DataFrame:
    """Per-group quantiles with linear interpolation between order statistics.

    Same definition as the default of NumPy and pandas: position p * (n - 1).
    Null values are ignored; a group with no values is absent. Returns the
    group columns, `n` and one column per probability.

    Groups of at most accuracy / 2 values are ranked whole. In larger groups
    every quantile has a bracket of its own, a few rank-error margins
    (n / accuracy each) wide, and only values inside a bracket are ranked. So
    no task sorts more than about max(accuracy / 2, 8 * n / accuracy) values,
    however far apart the quantiles lie. `few_groups` broadcasts the brackets, so that Spark can't broadcast the values.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    lo_p, hi_p = _bracket_probs(probs, accuracy)
    approx = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_ab"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    k = len(probs)
    each = F.array(*[F.struct(F.lit(i).alias("i"), F.col("_ab")[i].alias("lo"), F.col("_ab")[k + i].alias("hi")) for i in range(k)])
    whole = F.array(F.struct(F.lit(0).alias("i"), F.col("_min").alias("lo"), F.col("_max").alias("hi")))
    brackets = approx.select(*group_cols, "_n", F.when(F.col("_n") <= accuracy // 2, whole).otherwise(each).alias("_brackets"))
    brackets = F.broadcast(brackets) if few_groups else brackets
    ranked = _quantiles_in_brackets(values, brackets, group_cols, k, probs)
    outs = []
    for i, p in enumerate(probs):
        _, _, frac = _ranks_for(p, F.col("_n"))
        outs.append((F.col(f"_vlo{i}") + (F.col(f"_vhi{i}") - F.col(f"_vlo{i}")) * frac).alias(names[i]))
    return ranked.select(*group_cols, F.col("_n").alias("n"), *outs)


def exact_median(df: DataFrame, group_cols: list[str], value_col: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, group_cols, value_col, [0.5], [name]).drop("n")


def quantile_buckets(df: DataFrame, group_cols: list[str], value_col: str, n_buckets: int) -> DataFrame:
    """Attach `_bucket` in [0, n_buckets): an ascending range bucket of `value_col` per group."""
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(F.percentile_approx(value_col, probs, 10 * n_buckets).alias("_bounds"))
    v = F.col(value_col)
    return df.join(bounds, group_cols).withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < v))
    ).drop("_bounds")


def running_sums(
    df: DataFrame, group_cols: list[str], bucket_col: str, order: list[Column], measures: list[str]
) -> DataFrame:
    """Inclusive cumulative sums of `measures` per group in the given order.

    `bucket_col` must never decrease along `order` within a group. Only one
    bucket of one group is ever sorted in a single task.
    """
    totals = df.groupBy(*group_cols, bucket_col).agg(*[F.sum(m).alias(f"_t_{m}") for m in measures])
    w_b = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        bucket_col,
        *[F.coalesce(F.sum(f"_t_{m}").over(w_b), F.lit(0)).alias(f"_o_{m}") for m in measures],
    )
    w_r = Window.partitionBy(*group_cols, bucket_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = df.join(offsets, [*group_cols, bucket_col])
    out = joined.select(
        "*", *[(F.sum(m).over(w_r) + F.col(f"_o_{m}")).alias(f"cum_{m}") for m in measures]
    )
    return out.drop(*[f"_o_{m}" for m in measures])


def hash_rank(df: DataFrame, group_cols: list[str], key: Column, tie: str, bits: int = 10) -> DataFrame:
    """0-based position of each row within its group in the order of a uniform 31-bit key.

    Rows are bucketed by the key's high bits, so no task sorts a whole group.
    Adds `_key` and `rank0`.
    """
    shift = 31 - bits
    d = df.withColumn("_key", key).withColumn("_bucket", F.shiftright(F.col("_key"), shift)).withColumn("_one", F.lit(1))
    out = running_sums(d, group_cols, "_bucket", [F.col("_key"), F.col(tie)], ["_one"])
    return out.withColumn("rank0", F.col("cum__one") - 1).drop("_one", "cum__one", "_bucket")


def seeded_key(seed: int, *cols) -> Column:
    """Repeatable uniform 31-bit integer from md5 of '<seed>:<cols...>'."""
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long").bitwiseAND(F.lit(0x7FFFFFFF))

