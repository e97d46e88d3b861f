"""Daily runs on schedule, and again for the days whose pages changed since.

Beside its snapshots, the daily job's folder has a table of read marks: for each website and
day, the moment before which a page must have been stored to have been read.  Pages stored at or
after their day's mark are late; their days, and no others, are run again."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aluguel import schemas, session
from aluguel.operators import pages as page_ops
from aluguel.plans import daily
from aluguel.sources import storage

DAY_KEY = list(storage.PARTITION_COLUMNS)
MARKS = "read_marks"
MARK_SCHEMA = T.StructType([schemas.RESULT_PAGES["website"], schemas.RESULT_PAGES["snapshot_date"], T.StructField("read_before", T.TimestampType())])
RUN_AFTER = dt.timedelta(days=1, hours=5)  # from the start of a day to its run, in UTC
RERUN_SCHEMA = "website string, snapshot_date date, late_pages bigint, listings_before bigint, listings_after bigint"


def read_marks(spark: SparkSession, out_root: str) -> DataFrame:
    path = daily.DailyTables(out_root).path(MARKS)
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], MARK_SCHEMA)
    return storage.read_partitioned(spark, path, MARK_SCHEMA)


def parse_pages(pages: DataFrame, sites: DataFrame, made: list[str]) -> DataFrame:
    """The rows of all pages, staged, for several runs over the same pages: their HTML is then read once."""
    return session.stage(page_ops.page_rows(page_ops.complete_keys(pages), sites, keep=("stored_at",)), "parsed-pages", made)


def _run(spark: SparkSession, pages: DataFrame, sites: DataFrame, marks: DataFrame, out_root: str, rows: DataFrame | None) -> None:
    """Run the days of ``marks`` over ``pages``, then store the marks (also those of failed days).

    A broken-off call leaves the old marks, so the same days are run again."""
    days = defaultdict(list)
    for row in marks.select(*DAY_KEY).orderBy(*DAY_KEY).collect():
        days[row.website].append(row.snapshot_date)
    daily.run_days(spark, pages, sites, days, out_root, rows=rows)
    storage.write_partitioned(marks, daily.DailyTables(out_root).path(MARKS))


def run_on_schedule(spark: SparkSession, pages: DataFrame, sites: DataFrame, out_root: str, rows: DataFrame | None = None) -> None:
    """The daily job of every website and day, each over the pages stored by the time of its run.

    ``rows``: what ``parse_pages`` gives for the pages, if they have been parsed."""
    moment = F.col("snapshot_date").cast("timestamp") + F.lit(RUN_AFTER)
    marks = session.stage(pages.select(*DAY_KEY).distinct().withColumn("read_before", moment), "read-marks")
    in_time = F.col("stored_at") < moment
    _run(spark, pages.where(in_time), sites, marks, out_root, None if rows is None else rows.where(in_time))


def late_pages(pages: DataFrame, marks: DataFrame) -> DataFrame:
    """Per website and day with pages that its last run did not read: how many, and the mark after reading all."""
    late = F.col("read_before").isNull() | (F.col("stored_at") >= F.col("read_before"))
    return (pages.select(*DAY_KEY, "stored_at").join(marks, DAY_KEY, "left").groupBy(*DAY_KEY)
            .agg(F.count_if(late).alias("late_pages"), (F.max("stored_at") + F.expr("INTERVAL 0.000001 SECOND")).alias("read_before"))
            .where(F.col("late_pages") > 0))


def _snapshot_sizes(spark: SparkSession, out_root: str, days: DataFrame) -> dict[tuple[str, dt.date], int]:
    """Rows of each day's processed snapshot; days that have none are left out."""
    path = daily.DailyTables(out_root).processed
    if not storage.path_exists(spark, path):
        return {}
    stored = storage.read_partitioned(spark, path, schemas.DAILY_LISTINGS).join(days, DAY_KEY, "left_semi")
    sizes = {(r.website, r.snapshot_date): r["count"] for r in stored.groupBy(*DAY_KEY).count().collect()}
    for website, day in days.select(*DAY_KEY).collect():
        if (website, day) not in sizes and storage.path_exists(spark, storage.partition_dir(path, website, day)):
            sizes[website, day] = 0
    return sizes


def rerun_late_days(spark: SparkSession, pages: DataFrame, sites: DataFrame, out_root: str, rows: DataFrame | None = None) -> DataFrame:
    """Run the daily job again for the days that got pages since their last run, over all their pages.

    One row per such day: the pages that came late, of any status, and the listings of its processed snapshot
    before and after.  NULL listings: there is no snapshot, as no run of the day could be read.
    Where the rerun fails the earlier snapshot stays.  A second call without new pages runs nothing.
    ``rows``: what ``parse_pages`` gives for the pages, if they have been parsed."""
    late = session.stage(late_pages(pages, read_marks(spark, out_root)), "late-days")
    before = _snapshot_sizes(spark, out_root, late)
    _run(spark, pages, sites, late.select(*DAY_KEY, "read_before"), out_root, rows)
    after = _snapshot_sizes(spark, out_root, late)
    rows = [(r.website, r.snapshot_date, r.late_pages, before.get((r.website, r.snapshot_date)), after.get((r.website, r.snapshot_date)))
            for r in late.select(*DAY_KEY, "late_pages").collect()]
    return spark.createDataFrame(rows, RERUN_SCHEMA)
