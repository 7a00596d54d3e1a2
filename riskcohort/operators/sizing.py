"""Size-checked broadcasting and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest vocabulary or per-model side table that is broadcast to every task.
BROADCAST_MAX_ROWS = 100_000
# Training rows per model, and feature values in them; a model is fitted in one task, which must hold them.
MAX_FIT_ROWS, MAX_FIT_VALUES = 500_000, 20_000_000
FIT_PARTITIONS = 512


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a side table only after checking its row count.

    Above the bound the table is returned unhinted and Spark plans a shuffle
    join (or AQE converts it at runtime from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that iterative work reuses many times.

    With a shared checkpoint folder the rows are written there once as a
    Parquet table and read back: the plan is computed a single time (an RDD
    checkpoint would compute it twice), later plans start from the files, and
    the table survives the loss of the executors that computed it. Without a
    shared folder it is persisted to memory and disk; lost blocks are then
    recomputed from lineage.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = f"{folder.rstrip('/')}/riskcohort-tables/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


class ScratchTables:
    """Intermediate tables of one job, written to the shared checkpoint folder and deleted once nothing reads them.

    Only tables that this object wrote are ever deleted. Without a checkpoint folder the rows are persisted instead.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.tables = spark, []

    def put(self, df: DataFrame) -> DataFrame:
        """Compute the rows once and return them read back."""
        folder = checkpoint_dir(self.spark)
        if folder:
            path = f"{folder.rstrip('/')}/riskcohort-tables/{uuid.uuid4().hex}"
            df.write.parquet(path)
            self.tables.append((self.spark.read.schema(df.schema).parquet(path), path))
        else:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            kept.count()
            self.tables.append((kept, None))
        return self.tables[-1][0]

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that `put` returned and that no later plan reads."""
        for table, path in [t for t in self.tables if any(t[0] is x for x in tables)]:
            if path:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            else:
                table.unpersist()
        self.tables = [t for t in self.tables if not any(t[0] is x for x in tables)]


def store_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: the checkpoint folder, else the warehouse.

    On a cluster, a warehouse on the driver's own disk is refused: executors would write to theirs.
    """
    named = checkpoint_dir(spark)
    base = named or spark.conf.get("spark.sql.warehouse.dir")
    local = base.startswith(("file:", "/"))
    if not named and local and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the store root for one run of a job."""
    return f"{store_root(spark)}/riskcohort-{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a job's table to a fresh folder and return it read back."""
    path = fresh_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_for_fitting(train: DataFrame, keys: list[str], max_rows: int = MAX_FIT_ROWS, max_values: int = MAX_FIT_VALUES) -> DataFrame:
    """The rows (keys, patient_id, x, ...) that models learn from: at most about `max_rows` per group, or fewer if they are wide.

    Larger groups are sampled by a hash of patient_id, so a row's values don't influence whether it stays.

    Groups are dealt to many partitions, so that few share one. Fitting takes long for few bytes, and adaptive execution would
    merge such small partitions into one or two tasks.
    """
    spark = train.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, FIT_PARTITIONS)
    most = F.least(F.lit(max_rows), F.lit(max_values) / F.greatest(F.max(F.size("x")), F.lit(1)))
    sizes = train.groupBy(*keys).agg((most / F.count("*")).alias("_share")).where("_share < 1")
    if sizes.limit(1).count():
        place = F.pmod(F.xxhash64("patient_id", F.lit("fit")), F.lit(1 << 20)) / (1 << 20)
        train = train.join(sizes, keys, "left").where(place < F.coalesce("_share", F.lit(1.0))).drop("_share")
    return train.repartition(tasks, *keys)
