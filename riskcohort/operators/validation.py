"""Fold assignment, bootstrap resampling and fold-safe imputation and scaling.

Statistics used to fill or scale a held-out fold are computed only from the
other folds' rows: each training row is replicated once per fold it trains,
so one grouped aggregate yields every fold's statistics at once. There is one
row of them per fold and feature; they are broadcast, and the values stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcohort.operators.stats import exact_quantiles, hash_rank, seeded_key


def assign_folds(df: DataFrame, group_cols: list[str], k: int, seed: int, stratify: str | None = "y") -> DataFrame:
    """Seeded k-fold split per group, stratified on a label column.

    Rows are ordered by md5('<seed>:<group>:<id>') within (group, label) and
    dealt round-robin, so fold sizes per label differ by at most one and the
    result does not depend on row order or partitioning.
    """
    keys = [*group_cols, stratify] if stratify else list(group_cols)
    ranked = hash_rank(df, keys, seeded_key(seed, *group_cols, "patient_id"), "patient_id")
    return ranked.withColumn("fold", (F.col("rank0") % k).cast("int")).drop("rank0", "_key")


def stratified_bootstrap(df: DataFrame, group_cols: list[str], replicates: int, seed: int) -> DataFrame:
    """Resample each (group, y) with replacement to exactly its own size, per replicate.

    Rows are numbered 0..m-1 within (group, y); draw i of replicate r picks
    index md5(seed, r, group, y, i) mod m. Output: replicate, group columns,
    patient_id, y. Draws are repeatable for a seed.
    """
    keys = [*group_cols, "y"]
    numbered = hash_rank(df, keys, seeded_key(seed, "patient_id"), "patient_id").drop("_key")
    sizes = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    draws = numbered.join(sizes, keys).select(
        *keys, "rank0", "_m", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")
    )
    draws = draws.withColumn(
        "_pick", seeded_key(seed, "replicate", *keys, "rank0") % F.col("_m")
    )
    pool = numbered.select(*keys, F.col("rank0").alias("_pick"), "patient_id")
    return draws.join(pool, [*keys, "_pick"]).select(
        F.col("replicate").cast("int"), *keys, "patient_id"
    ).select("replicate", *group_cols, "patient_id", "y")


def training_copies(rows: DataFrame, k: int) -> DataFrame:
    """Each row once per fold it trains: train_fold in 0..k-1 except its own fold."""
    folds = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))
    return rows.withColumn("train_fold", F.explode(folds))


def fold_fill_values(rows: DataFrame, key: str, k: int, method: str) -> DataFrame:
    """(train_fold, key, fill) from the non-null training values: median or mean."""
    train = training_copies(rows.where(F.col("value").isNotNull()), k)
    if method == "median":
        return exact_quantiles(train, ["train_fold", key], "value", [0.5], ["fill"], few_groups=True).drop("n")
    if method == "mean":
        return train.groupBy("train_fold", key).agg(F.avg("value").alias("fill"))
    raise ValueError(f"unknown fill method {method!r}")


def impute_folds(rows: DataFrame, key: str, k: int, method: str) -> DataFrame:
    """Fill held-out nulls with training-fold statistics; observed values stay.

    `rows` has patient_id, fold, key and value (null when missing).
    """
    fills = fold_fill_values(rows, key, k, method).withColumnRenamed("train_fold", "fold")
    return rows.join(F.broadcast(fills), ["fold", key], "left").select(
        "fold", "patient_id", key, F.coalesce(F.col("value"), F.col("fill")).alias("value")
    )


def standardize_folds(rows: DataFrame, key: str, k: int) -> DataFrame:
    """Median-fill, then scale held-out rows by the training rows' mean and population std."""
    medians = fold_fill_values(rows, key, k, "median")
    train = training_copies(rows, k).join(F.broadcast(medians), ["train_fold", key], "left").select(
        "train_fold", key, F.coalesce(F.col("value"), F.col("fill")).alias("filled")
    )
    scale = train.groupBy("train_fold", key).agg(F.avg("filled").alias("_mean"), F.stddev_pop("filled").alias("_std"))
    stats = medians.join(scale, ["train_fold", key], "full").withColumnRenamed("train_fold", "fold")
    held = rows.join(F.broadcast(stats), ["fold", key], "left").withColumn("_x", F.coalesce(F.col("value"), F.col("fill")))
    z = F.when(F.col("_x").isNull(), F.lit(None)).when(F.col("_std") == 0, F.lit(0.0)).otherwise(
        (F.col("_x") - F.col("_mean")) / F.col("_std")
    )
    return held.select("fold", "patient_id", key, z.cast("double").alias("z"))
