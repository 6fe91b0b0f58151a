"""Incremental maintenance of the clean sales table and its monthly regional totals.

- ``stream_ingest_sales``: sales files arriving in the input folder are cleaned by the
  batch rules and appended to a year-partitioned table. The file sink's commit log and
  the checkpoint make each file count exactly once across stops and restarts.
- ``stream_region_month_totals``: running counts and price totals per region and
  month. There is no watermark, so a late row updates its own month whenever it
  arrives; the state holds one row per region and month, bounded by the calendar.
- ``refresh_sales_years``: rebuilds chosen transfer years of the clean table in place
  with dynamic partition overwrite; rerunning with the same years converges.
- ``upsert_sales_changes``: applies change and delete records to get each transaction's
  current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.operators import cleaning
from brickwork.plans import pipeline as P
from brickwork.plans.workspace import Workspace
from brickwork.session import path_exists
from brickwork.sources import tables as T
from brickwork.sources.sinks import overwrite_partitions, write_parquet


def _sales_stream(spark: SparkSession, ws: Workspace, files_per_trigger: int | None = None) -> DataFrame:
    """Sales files as a stream: ``price_paid*.parquet`` in the input folder, files or folders of files."""
    reader = spark.readStream.schema(ws.table(T.SALES).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{ws.root}/{T.SALES}*.parquet")


def stream_ingest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean arriving sales files into the year-partitioned table; returns the table so far."""
    ws = Workspace(spark, tables_dir)
    out = f"{ws.maintained_dir}/clean_sales"
    query = (
        cleaning.clean_sales(_sales_stream(spark, ws))
        .writeStream.format("parquet")
        .partitionBy("year")
        .option("checkpointLocation", f"{ws.maintained_dir}/clean_sales_checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.parquet(out).select(*cleaning.CLEAN_SALES_COLUMNS)


def _latest_totals(spark: SparkSession, root: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    if not versions:
        return None
    return spark.read.parquet(f"{root}/batch={max(versions)}")


TOTALS_SCHEMA = "region_name string, year int, month int, n_sales bigint, total_price double"


def stream_region_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale counts and price totals per region and month, kept current as sales files arrive.

    Each trigger emits the complete (calendar-bounded) result and writes it as a new
    version folder named by the batch id; a retried batch rewrites the same folder, and
    readers take the newest complete version.
    """
    ws = Workspace(spark, tables_dir)
    lookup = P.postcode_lookup(ws).select("postcode_nospace", "region_name")
    root = f"{ws.maintained_dir}/region_month_totals"
    totals = (
        cleaning.clean_sales(_sales_stream(spark, ws))
        .join(lookup, "postcode_nospace")
        .groupBy("region_name", "year", "month")
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("price").alias("total_price"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{ws.maintained_dir}/region_month_totals_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = _latest_totals(spark, root)
    if latest is None:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return latest.select("region_name", "year", "month", "n_sales", "total_price")


def refresh_sales_years(spark: SparkSession, tables_dir: str, years: list[int] | None = None) -> DataFrame:
    """Re-derive the clean rows of transfer years ``years`` from all sales files and replace those partitions.

    The maintained table starts as a copy of the clean sales table. Other years keep
    their files; a refreshed year without rows left becomes empty. Without ``years``, every year present in the input or the table is
    refreshed.
    """
    ws = Workspace(spark, tables_dir)
    table = f"{ws.maintained_dir}/sales_table"
    if not path_exists(spark, f"{table}/_SUCCESS"):
        write_parquet(P.clean_sales(ws), table, partition_by=["year"], overwrite=True)
    fresh = cleaning.clean_sales(ws.table(T.SALES))
    if years is None:
        present = {r.year for r in spark.read.parquet(table).select("year").distinct().collect()}
        present |= {r.year for r in fresh.select("year").distinct().collect()}
        years = sorted(y for y in present if y is not None)
    overwrite_partitions(fresh.where(F.col("year").isin(*years)), table, ["year"])
    left = {r.year for r in fresh.where(F.col("year").isin(*years)).select("year").distinct().collect()}
    for year in set(years) - left:
        if path_exists(spark, f"{table}/year={year}"):
            spark.createDataFrame([], fresh.drop("year").schema).write.mode("overwrite").parquet(f"{table}/year={year}")
    return spark.read.parquet(table).select(*cleaning.CLEAN_SALES_COLUMNS)


# Order of records of one transaction within a yearly file: addition, change, delete.
STATUS_ORDER = {"A": 0, "C": 1, "D": 2}


def current_sales(raw: DataFrame) -> DataFrame:
    """The current state of each transaction after its change and delete records.

    Per transaction the latest record wins, by file year and then addition < change <
    delete. A delete removes the transaction; an addition or change is kept when it
    passes the cleaning rules other than the record status. The pick is a grouped
    ``min`` over a struct, so copies and busy transactions are reduced map-side.
    """
    typed = cleaning.typed_sales(raw)
    rank = F.coalesce(
        F.try_element_at(F.create_map(*[x for k, v in STATUS_ORDER.items() for x in (F.lit(k), F.lit(v))]), F.col("record_status")),
        F.lit(-1),
    )
    latest = cleaning.latest_per_key(
        typed.where(F.col("transaction_id").isNotNull()),
        ["transaction_id"],
        [F.negative(F.col("file_year")), F.negative(rank)],
    )
    keep = F.col("record_status").isin("A", "C")
    for name, rule in cleaning.sales_rules(latest):
        if name != "record_status":
            keep = keep & rule
    return cleaning.derive_sale_columns(latest.where(keep))


def upsert_sales_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sales with change and delete records applied: one current row per transaction."""
    ws = Workspace(spark, tables_dir)
    return ws.stage("current_sales", lambda: current_sales(ws.table(T.SALES)), ["year"], cleaning.CLEAN_SALES_COLUMNS)
