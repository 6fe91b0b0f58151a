"""The materialised stages of the valuation pipeline for one input folder.

A ``Workspace`` reads the raw tables of one folder and writes each pipeline stage
(clean sales, certificates, enriched and matched sales, the feature table, the
prepared model table, saved models) once, below the shared work folder. Later jobs
read the written stage instead of recomputing its lineage. Stages live under a digest
of the inputs, so changed inputs get fresh stages; ``overwrite=True`` rebuilds.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession

from brickwork.session import fingerprint, path_exists, work_dir
from brickwork.sources import tables as T
from brickwork.sources.sinks import write_parquet

# Bumped whenever a stage's definition changes, so older stages are not reused.
STAGE_FORMAT = "v8"

# The tables that stages are built from. Valuation requests are read anew by each job, so
# new ones leave stages and models alone.
STAGE_TABLES = (
    T.SALES, T.CERTIFICATES, T.POSTCODES, T.REGIONS, T.SERIES, T.PANELS,
    T.CENSUS, T.INDICATORS, T.AREAS, T.DEFAULTS,
)


log = logging.getLogger("brickwork")


def counts_with_shares(counts: dict[str, int]) -> str:
    """Counts as text, each with its share of the first; zeros are left out."""
    total = next(iter(counts.values()), 0)
    return ", ".join(f"{name} {n} ({n / total:.2%})" if total else f"{name} {n}" for i, (name, n) in enumerate(counts.items()) if n or not i)


class Workspace:
    def __init__(self, spark: SparkSession, tables_dir: str, overwrite: bool = False, stage_dir: str | None = None):
        self.spark = spark
        self.root = tables_dir.rstrip("/")
        self.overwrite = overwrite
        if stage_dir is None:
            digest = fingerprint(spark, [T.table_path(self.root, t) for t in STAGE_TABLES])
            stage_dir = f"{work_dir(spark)}/stages-{STAGE_FORMAT}-{digest}"
        self.stage_dir = stage_dir
        # Tables and stream progress that are kept up to date stay in one place for an input
        # folder, however its tables change.
        place = hashlib.sha1(self.root.encode()).hexdigest()[:16]
        self.maintained_dir = f"{work_dir(spark)}/maintained-{STAGE_FORMAT}-{place}"
        self._built: set[str] = set()

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.stage_dir}/{name}"

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: list[str] | None = None,
        columns: tuple[str, ...] | list[str] | None = None,
        counted: Observation | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """The named stage, written from ``build()`` on first use.

        ``counted`` observes the rows as they are written; its counts are logged, each with its
        share of the first.

        Partition columns move to the end of a Parquet schema, so partitioned stages
        pass ``columns`` to restore their order. ``clustered`` says that ``build()`` keeps the
        folders of the stage it reads, see ``write_parquet``.
        """
        path = self.path(name)
        rebuild = self.overwrite and name not in self._built
        if rebuild or not self.has(name):
            write_parquet(build(), path, partition_by=partition_by, overwrite=True, clustered=clustered)
            self._built.add(name)
            if counted is not None:
                log.info("%s: %s", name, counts_with_shares(counted.get))
        out = self.spark.read.parquet(path)
        return out.select(*columns) if columns else out
