"""Partitioned writes: every row kept, null partition values included, big folders split."""

import glob
import os

from pyspark.sql import functions as F

from brickwork.sources.sinks import cluster_by_partition, write_parquet


def test_cluster_by_partition_keeps_rows_and_splits_large_years(spark, scratch):
    rows = [(i, 2020 if i % 3 else 2021, f"r{i}") for i in range(600)] + [(1000 + i, None, "no year") for i in range(5)]
    # A repeated row stays repeated.
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "id int, year int, text string").repartition(5)
    clustered = cluster_by_partition(df, ["year"], rows_per_file=100)
    assert sorted(map(tuple, clustered.collect()), key=repr) == sorted(rows, key=repr)
    # Each task holds rows of about one year: 2020 (400 rows) spreads over about 4 slots.
    per_task = clustered.groupBy(F.spark_partition_id().alias("p")).agg(F.countDistinct("year").alias("years"))
    assert per_task.agg(F.max("years")).first()[0] <= 3
    path = write_parquet(df, os.path.join(scratch, "t"), partition_by=["year"])
    back = spark.read.parquet(path)
    assert back.count() == len(rows)
    # Far below the default rows per file: one file per year, not one per input partition.
    assert len(glob.glob(os.path.join(path, "year=2020", "*.parquet"))) == 1
    assert back.where(F.col("year").isNull()).count() == 5


def test_rows_that_lie_by_folder_are_written_without_a_shuffle(spark, scratch):
    years = spark.range(300).select("id", (F.col("id") % 3 + 2020).cast("int").alias("year"))
    source = write_parquet(years, os.path.join(scratch, "by-year"), partition_by=["year"])
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    task = F.spark_partition_id().alias("task")
    read = spark.read.parquet(source).select("id", "year", task)
    path = write_parquet(read.select("id", "year", "task"), os.path.join(scratch, "copy"), partition_by=["year"], clustered=True)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select("id", "year").collect())) == sorted(map(tuple, years.collect()))
    # Each file was written by the task that read its rows.
    files = back.groupBy(F.input_file_name().alias("file")).agg(F.countDistinct("task").alias("tasks"), F.first("task").alias("task"))
    assert all(r.tasks == 1 and f"part-{r.task:05d}-" in r.file for r in files.collect())
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
