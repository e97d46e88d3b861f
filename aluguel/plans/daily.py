"""The daily job and its backfill: explicit websites and days, idempotent writes.

For each day the job reads that day's stored pages, keeps the latest
successful fetch of each page, reads the page range from page 1's title,
extracts the cards of in-range pages and writes:

* ``<root>/outputs_extracted_data``  valid listings (the raw snapshot),
* ``<root>/rejects``                 in-range cards that failed, with reasons,
* ``<root>/outputs_processed_data``  the raw snapshot promoted unchanged,
* ``<root>/run_reports``             counts of runs, unreadable runs, pages,
                                      cards, listings and rejects, and status.

Each table is partitioned by ``website`` and ``snapshot_date``; a run
replaces exactly the partitions of the days it completed, so reruns are
idempotent and other days are untouched.  A day on which no run has a
readable count fails: nothing of that day is written (a single-day run raises
before any write).  A day without valid cards leaves empty partitions that
still carry the schema.

Days are processed together in one plan, not one job per day; only a
per-day summary (one row per day) reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aluguel import schemas, session
from aluguel.operators import captures
from aluguel.operators import cards as card_ops
from aluguel.operators import pages as page_ops
from aluguel.sources import storage

RAW_STAGE = "outputs_extracted_data"
PROCESSED_STAGE = "outputs_processed_data"
REJECTS = "rejects"
REPORTS = "run_reports"

DAY_KEY = list(storage.PARTITION_COLUMNS)
LISTING_KEY = ["page_id", "card_pos", *schemas.PAGE_KEY]
DAY_LISTING_COLUMNS = [f.name for f in schemas.DAILY_LISTINGS.fields]
DAY_REJECT_COLUMNS = [f.name for f in schemas.DAILY_REJECTS.fields]

REPORT_SCHEMA = T.StructType([
    T.StructField("website", T.StringType()), T.StructField("snapshot_date", T.DateType()),
    T.StructField("status", T.StringType()), T.StructField("fetched_pages", T.LongType()),
    T.StructField("pages", T.LongType()), T.StructField("runs", T.LongType()),
    T.StructField("unreadable_runs", T.LongType()), T.StructField("cards", T.LongType()),
    T.StructField("listings", T.LongType()), T.StructField("rejects", T.LongType()),
])


class NoReadableRun(RuntimeError):
    """No run of the day has a readable result count; nothing was written."""


@dataclass(frozen=True)
class DailyTables:
    root: str

    def path(self, stage: str) -> str:
        return f"{self.root.rstrip('/')}/{stage}"

    @property
    def raw(self) -> str:
        return self.path(RAW_STAGE)

    @property
    def processed(self) -> str:
        return self.path(PROCESSED_STAGE)

    @property
    def rejects(self) -> str:
        return self.path(REJECTS)

    @property
    def reports(self) -> str:
        return self.path(REPORTS)


Days = dict[str, list[dt.date]]  # the days to run of each website


def of_days(days: Days) -> Column:
    """Whether a row belongs to one of the days; reaches the scan."""
    return functools.reduce(operator.or_, [(F.col("website") == w) & F.col("snapshot_date").isin(chosen) for w, chosen in days.items()])


def _pairs(days: Days) -> list[tuple[str, dt.date]]:
    return [(website, day) for website, chosen in days.items() for day in chosen]


def _by_website(pairs: list[tuple[str, dt.date]]) -> Days:
    days: Days = {}
    for website, day in pairs:
        days.setdefault(website, []).append(day)
    return days


def day_cards(result_pages: DataFrame, sites: DataFrame, days: Days, made: list[str] | None = None,
              rows: DataFrame | None = None):
    """(classified in-range cards, run counts, stored rows, chosen pages) of the days.

    The latest successful fetch of each page key is chosen from keys and
    timestamps alone.  The days' pages are read and parsed once (staged in
    the shared checkpoint folder) and then joined to the chosen page ids, so
    the HTML is neither read twice nor moved.  ``rows``: the pages' rows, where they
    have been parsed before (``page_rows`` of the same pages); no HTML is read then."""
    stored = result_pages.where(of_days(days))
    scanned = page_ops.scan_pages(stored)
    latest = page_ops.latest_page_fetch(scanned)
    chosen = latest.select("page_id")
    parsed = page_ops.staged_page_rows(scanned, sites, made=made) if rows is None else rows.where(of_days(days))
    staged = parsed.join(chosen, "page_id")
    first = page_ops.staged_first_page_counts(staged)
    # Every run with a stored page counts, also one whose fetches all failed.
    counts = scanned.where(page_ops.has_key()).select(*schemas.RUN_KEY).distinct().join(first, schemas.RUN_KEY, "left")
    cards = captures.cards_in_range(page_ops.staged_cards(staged), first)
    return card_ops.classify(cards, LISTING_KEY), counts, stored, chosen


def _day_summary(spark: SparkSession, counts: DataFrame, stored: DataFrame, chosen: DataFrame) -> dict:
    runs = (counts.groupBy(*DAY_KEY)
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum(F.when(F.col("result_count").isNull(), 1).otherwise(0)).cast("bigint").alias("unreadable_runs")))
    fetched = stored.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("fetched_pages"))
    return {(r["website"], r["snapshot_date"]): r.asDict() for r in fetched.join(runs, DAY_KEY, "left").collect()}


def run_days(spark: SparkSession, result_pages: DataFrame, sites: DataFrame, days: Days, out_root: str,
             require_all: bool = False, rows: DataFrame | None = None) -> DataFrame:
    """Run the daily job for the days of all given websites together and return the report rows.

    ``require_all`` makes a day without a readable run fatal (raising before
    any write); otherwise such days are reported as failed and skipped.
    ``rows``: the pages' parsed rows, if there are any yet (see ``day_cards``)."""
    tables = DailyTables(out_root)
    made: list[str] = []
    try:
        return _run_days(spark, result_pages, sites, days, tables, require_all, made, rows)
    finally:
        # The outputs are written tables; the staged rows behind them are not
        # needed once the run has finished (or failed).
        session.remove_staged(spark, made)


def _run_days(spark: SparkSession, result_pages: DataFrame, sites: DataFrame, days: Days, tables: DailyTables,
              require_all: bool, made: list[str], rows: DataFrame | None) -> DataFrame:
    if not _pairs(days):
        return spark.createDataFrame([], REPORT_SCHEMA)
    classified, counts, stored, chosen = day_cards(result_pages, sites, days, made, rows)
    summary = _day_summary(spark, counts, stored, chosen)
    ok_days, failed = [], []
    for day in _pairs(days):
        info = summary.get(day)
        readable = info and info.get("runs") and (info["runs"] - (info["unreadable_runs"] or 0)) > 0
        (ok_days if readable else failed).append(day)
    if require_all and failed:
        raise NoReadableRun("no run with a readable result count: " + ", ".join(f"{website} on {day}" for website, day in failed))

    reports = []
    if ok_days:
        kept = session.stage(classified.where(of_days(_by_website(ok_days))), "daily-cards", made)
        per_day = {(r["website"], r["snapshot_date"]): r for r in kept.groupBy(*DAY_KEY).agg(
            F.count(F.lit(1)).alias("cards"),
            F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("listings"),
            F.countDistinct("page_id").alias("pages")).collect()}
        listings = card_ops.valid_listings(kept, LISTING_KEY).select(*DAY_LISTING_COLUMNS)
        rejects = kept.where(F.col("reason").isNotNull()).select(*DAY_REJECT_COLUMNS)
        _write_days(spark, listings, tables.raw, schemas.DAILY_LISTINGS,
                    [d for d in ok_days if not per_day.get(d) or not per_day[d]["listings"]])
        _write_days(spark, rejects, tables.rejects, schemas.DAILY_REJECTS,
                    [d for d in ok_days if not per_day.get(d) or per_day[d]["cards"] == per_day[d]["listings"]])
        promote_days(spark, tables, ok_days)
        for day in ok_days:
            row = per_day.get(day)
            cards = row["cards"] if row else 0
            good = row["listings"] if row else 0
            info = summary[day]
            reports.append((*day, "ok", info["fetched_pages"], row["pages"] if row else 0,
                            info["runs"], info["unreadable_runs"], cards, good, cards - good))
    for day in failed:
        info = summary.get(day) or {}
        reports.append((*day, "failed", info.get("fetched_pages") or 0, 0, info.get("runs") or 0,
                        info.get("unreadable_runs") or 0, 0, 0, 0))
    report = spark.createDataFrame(reports, REPORT_SCHEMA)
    if reports:
        storage.write_partitioned(report, tables.reports)
    return report


def _write_days(spark: SparkSession, df: DataFrame, root: str, schema: T.StructType,
                empty_days: list[tuple[str, dt.date]]) -> None:
    """Replace the partitions of the days that ``df`` covers: rows via dynamic
    overwrite, and an explicitly empty partition for each day that has no rows."""
    storage.write_partitioned(df, root, cluster_by=("search_url", "page_no", "card_pos"))
    storage.empty_stale_partitions(spark, root, empty_days, schema, create=True)


def promote_days(spark: SparkSession, tables: DailyTables, days: list[tuple[str, dt.date]]) -> None:
    """Copy the raw snapshots of ``days`` unchanged to the processed stage."""
    raw = (storage.read_partitioned(spark, tables.raw, schemas.DAILY_LISTINGS)
           .where(of_days(_by_website(days))))
    storage.write_partitioned(raw, tables.processed)  # file by file, as the raw snapshot is laid out
    present = {tuple(r) for r in raw.select(*DAY_KEY).distinct().collect()}
    storage.empty_stale_partitions(spark, tables.processed, [day for day in days if day not in present],
                                   schemas.DAILY_LISTINGS, create=True)


def processed_listings(spark: SparkSession, out_root: str, website: str, days: list[dt.date]) -> DataFrame:
    """The processed snapshot rows of ``website`` on ``days``."""
    if not days:
        return spark.createDataFrame([], schemas.DAILY_LISTINGS)
    return (storage.read_partitioned(spark, DailyTables(out_root).processed, schemas.DAILY_LISTINGS)
            .where((F.col("website") == website) & F.col("snapshot_date").isin(days))
            .select(*DAY_LISTING_COLUMNS))


def daily_run(spark: SparkSession, result_pages: DataFrame, sites: DataFrame, website: str,
              day: dt.date, out_root: str) -> DataFrame:
    """The daily job for one website and day; returns the processed listings.

    Raises NoReadableRun (writing nothing) when no run of the day has a
    readable result count."""
    run_days(spark, result_pages, sites, {website: [day]}, out_root, require_all=True)
    return processed_listings(spark, out_root, website, [day])


def run_reports(spark: SparkSession, out_root: str, website: str) -> DataFrame:
    """The run reports the daily job wrote for ``website`` (one row per day run)."""
    return (storage.read_partitioned(spark, DailyTables(out_root).reports, REPORT_SCHEMA)
            .where(F.col("website") == website)
            .select(*[f.name for f in REPORT_SCHEMA.fields]))


def daily_rejects(spark: SparkSession, out_root: str, website: str, day: dt.date) -> DataFrame:
    """The rejects the daily job wrote for one website and day."""
    return (storage.read_partitioned(spark, DailyTables(out_root).rejects, schemas.DAILY_REJECTS)
            .where((F.col("website") == website) & (F.col("snapshot_date") == F.lit(day)))
            .select(*DAY_REJECT_COLUMNS))


def backfill(spark: SparkSession, result_pages: DataFrame, sites: DataFrame, website: str,
             first_day: dt.date, last_day: dt.date, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Rerun the daily job for every day from ``first_day`` to ``last_day``.

    Returns (processed listings of the completed days, report of every day);
    failed days keep whatever they held before."""
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    report = run_days(spark, result_pages, sites, {website: days}, out_root)
    ok = [r["snapshot_date"] for r in report.where(F.col("status") == "ok").select("snapshot_date").collect()]
    return processed_listings(spark, out_root, website, ok), report
