"""Writers: Parquet tables (optionally partitioned by year) and CSV reports."""

from __future__ import annotations

from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.session import path_exists

# So many folders may be open at once in a task whose rows aren't sorted by folder.
OPEN_FOLDERS = 64


def cluster_by_partition(df: DataFrame, partition_by: list[str], rows_per_file: int | None = None) -> DataFrame:
    """Rows grouped so each write task fills about one partition folder.

    Without it every write task opens a file in every folder it holds rows for (tasks x
    folders files). By default Spark deals the rows by folder in the same pass that computes
    them, and splits large folders by their measured bytes.

    With ``rows_per_file``, one narrow aggregate first counts the rows of each folder; a
    folder gets one write slot per that many rows and a row hash picks the slot.
    """
    if rows_per_file is None:
        return df.hint("rebalance", *partition_by)
    counts = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_rows"))
    spreads = counts.select(*partition_by, F.greatest(F.lit(1), F.ceil(F.col("_rows") / rows_per_file)).cast("long").alias("_spread"))
    slots = int(spreads.agg(F.sum("_spread")).first()[0] or 1)
    keys = [F.col(c) for c in partition_by]
    spread = spreads.select(*[F.col(c).alias(f"_k_{c}") for c in partition_by], "_spread")
    cond = None
    for c in partition_by:
        term = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = term if cond is None else cond & term
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("_spread"))
    return (
        df.join(F.broadcast(spread), cond)
        .withColumn("_slot", slot)
        .repartition(slots, *keys, F.col("_slot"))
        .drop("_slot", "_spread", *[f"_k_{c}" for c in partition_by])
    )


@contextmanager
def unsorted_folders(spark: SparkSession):
    """Writes in this block keep a file open for each folder instead of sorting every task's rows."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, overwrite: bool = False, clustered: bool = False) -> str:
    """Write Snappy Parquet. An existing complete output is kept unless ``overwrite``.

    ``clustered`` says that each task has rows of few folders already, as after reading a table
    with the same folders. They are then written where they are, without a shuffle.
    """
    spark = df.sparkSession
    if not overwrite and path_exists(spark, f"{path}/_SUCCESS"):
        return path
    if partition_by and not clustered:
        df = cluster_by_partition(df, partition_by)
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_folders(spark) if partition_by else nullcontext():
        writer.parquet(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions present in ``df``; other partitions keep their files.

    Dynamic partition overwrite stages new files and swaps each partition at commit,
    so a stopped run leaves every partition either old or new, and a rerun converges.
    """
    (
        cluster_by_partition(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def write_csv_report(df: DataFrame, path: str) -> str:
    """A small result table as one CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A saved report, with the types of ``schema``."""
    return spark.read.option("header", True).schema(schema).csv(path)
