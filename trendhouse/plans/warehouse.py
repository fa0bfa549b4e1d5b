"""The whole warehouse in one run, from raw files to analytics.

A raw folder holds `raw_statistics` (CSV exports and API documents, at any
depth) and `raw_statistics_reference_data` (category documents).
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.plans import gold as PG
from trendhouse.plans import quality as PQ
from trendhouse.plans import reference as PR
from trendhouse.plans import silver as PS
from trendhouse.runtime import DEFAULT_JOB_NAME, RunFolder, new_run_folder
from trendhouse.sources import landing

log = logging.getLogger(__name__)

STATISTICS_FOLDER = "raw_statistics"
REFERENCE_FOLDER = "raw_statistics_reference_data"


def build_warehouse(spark: SparkSession, root: str, now: datetime | None = None, job_name: str = DEFAULT_JOB_NAME,
                    run: RunFolder | None = None) -> DataFrame:
    """Build both Silver tables from the files below `root`, check them, and publish the analytics if they pass.

    One row per table: its rows, and the sum of its views. Both are NULL for a
    table that was not published. Category files that do not load are reported
    and stop nothing; statistics that fail their gate leave only the reference
    table.
    """
    run = run or new_run_folder(spark)
    built: dict[str, DataFrame] = {}
    try:
        with landing.small_files(spark):
            path, _ = PS.build_silver_table(*landing.scan_statistics(spark, f"{root}/{STATISTICS_FOLDER}"), run, now, job_name)
        silver = built[PQ.STATISTICS] = PS.read_silver(spark, path)
    except PS.SilverGateError as refused:
        log.error("no statistics published: %s", refused)
        silver = refused
    path, _ = PR.load_reference(landing.read_documents(spark, root, REFERENCE_FOLDER), run, now)
    built[PQ.REFERENCE] = PR.read_reference(spark, path)
    paths = PQ.publish_gold_if_valid(spark, silver, built[PQ.REFERENCE], run, now)
    return _summary(spark, built | {name: spark.read.parquet(path) for name, path in paths.items()})


def _summary(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    views = {PQ.STATISTICS: F.sum("views"), PQ.REFERENCE: F.lit(None)}
    rows = []
    for name in (PQ.STATISTICS, PQ.REFERENCE, *PG.GOLD_TABLES):
        counted = (None, None)
        if name in built:
            counted = built[name].agg(F.count("*"), views.get(name, F.sum("total_views")).cast("bigint")).first()
        rows.append((name, *counted))
    return spark.createDataFrame(rows, "table_name string, rows bigint, total_views bigint")
