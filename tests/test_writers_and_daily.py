"""Writers, the daily job and its backfill: idempotence, overwrite scope,
failure before any write, and exact CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aluguel import jobs, schemas
from aluguel.plans import daily, snapshots as snapshot_plans
from aluguel.sources import snapshots, tables
from test_sql_reference import spark_rows


def test_daily_run_is_idempotent_and_scoped(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.01"
    pages, sites = tables.result_pages(spark, root), tables.sites(spark, root)
    website, day = jobs.busiest_page_day(spark, root)
    first = spark_rows(daily.daily_run(spark, pages, sites, website, day, tmp_root))
    assert first
    other_days = [r["snapshot_date"] for r in pages.where(F.col("website") == website)
                  .select("snapshot_date").distinct().orderBy("snapshot_date").limit(2).collect()]
    other = next(d for d in other_days if d != day)
    daily.run_days(spark, pages, sites, {website: [other]}, tmp_root)
    again = spark_rows(daily.daily_run(spark, pages, sites, website, day, tmp_root))
    assert again == first
    assert spark_rows(daily.processed_listings(spark, tmp_root, website, [other]))


def test_daily_run_without_readable_count_writes_nothing(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.001"
    pages, sites = tables.result_pages(spark, root), tables.sites(spark, root)
    website, day = jobs.busiest_page_day(spark, root)
    no_first_pages = pages.where(~((F.col("website") == website) & (F.col("snapshot_date") == day)
                                   & (F.col("url") == F.col("search_url"))))
    out = f"{tmp_root}/out"
    with pytest.raises(daily.NoReadableRun):
        daily.daily_run(spark, no_first_pages, sites, website, day, out)
    assert not os.path.exists(out)


def test_backfill_reports_failed_days_and_keeps_them(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.001"
    pages, sites = tables.result_pages(spark, root), tables.sites(spark, root)
    website, day = jobs.busiest_page_day(spark, root)
    listings, report = daily.backfill(spark, pages, sites, website, day - dt.timedelta(days=1), day, tmp_root)
    status = {r["snapshot_date"]: r["status"] for r in report.collect()}
    assert status[day] == "ok" and len(status) == 2
    before = spark_rows(listings)
    listings2, _ = daily.backfill(spark, pages, sites, website, day - dt.timedelta(days=1), day, tmp_root)
    assert spark_rows(listings2) == before


def test_write_parquet_replaces_only_written_partitions(spark, data_dir, tmp_root):
    combined = snapshots.combine_snapshots(tables.raw_snapshots(spark, f"{data_dir}/sf0.001"))
    everything = spark_rows(snapshot_plans.write_snapshots(spark, combined, tmp_root))
    assert everything == spark_rows(combined)
    website, day = combined.select("website", "snapshot_date").first()
    one_day = combined.where((F.col("website") == website) & (F.col("snapshot_date") == day))
    after = spark_rows(snapshot_plans.write_snapshots(spark, one_day.limit(1), tmp_root))
    assert len(after) == len(everything) - one_day.count() + 1
    again = spark_rows(snapshot_plans.write_snapshots(spark, combined, tmp_root))
    assert again == everything


def test_overwrite_snapshot_scope(spark, data_dir, tmp_root):
    combined = snapshots.combine_snapshots(tables.raw_snapshots(spark, f"{data_dir}/odd"))
    snapshot_plans.write_snapshots(spark, combined, tmp_root)
    website, day = jobs.largest_snapshot(spark, f"{data_dir}/odd")
    others = combined.where(~((F.col("website") == website) & (F.col("snapshot_date") == day)))
    replacement = snapshot_plans.day_replacement(combined, website, day)
    once = spark_rows(snapshot_plans.overwrite_snapshot(spark, replacement, tmp_root, website, day))
    twice = spark_rows(snapshot_plans.overwrite_snapshot(spark, replacement, tmp_root, website, day))
    assert once == twice
    assert once == sorted(spark_rows(others) + spark_rows(replacement.select(
        F.lit(website), F.lit(day), *schemas.LISTING_COLUMNS)), key=repr)
    empty = spark.createDataFrame([], schemas.LISTING_FIELDS)
    emptied = spark_rows(snapshot_plans.overwrite_snapshot(spark, empty, tmp_root, website, day))
    assert emptied == spark_rows(others)


def test_promote_snapshot_missing_day_fails_without_writing(spark, data_dir, tmp_root):
    raw = tables.raw_snapshots(spark, f"{data_dir}/sf0.001")
    with pytest.raises(snapshot_plans.MissingSnapshot):
        snapshot_plans.promote_snapshot(spark, raw, "larcerto", dt.date(1999, 1, 1), tmp_root + "/p")
    assert not os.path.exists(tmp_root + "/p")
    website, day = jobs.largest_snapshot(spark, f"{data_dir}/sf0.001")
    first = spark_rows(snapshot_plans.promote_snapshot(spark, raw, website, day, tmp_root + "/p"))
    assert first == spark_rows(snapshot_plans.promote_snapshot(spark, raw, website, day, tmp_root + "/p"))
    assert len(first) == snapshots.scan_snapshot(raw, website, day).count()


def test_csv_round_trip_keeps_awkward_text(spark, tmp_root):
    # Made-up rows with the text that breaks naive CSV: separators, quotes,
    # line breaks, empty versus NULL, outer spaces, accents, large numbers.
    rows = [
        ("larcerto", dt.date(2026, 10, 1), 1500.0, None, 'Rua "A", 10\nfundos', "  Centro, São José ", 70, 2, 1, None),
        ("larcerto", dt.date(2026, 10, 1), 15000000.0, 0.0, "", "", None, None, 1, 0),
        ("casafacil", dt.date(2026, 12, 30), 1.5e-3, 123456789012.0, None, "ç\tã", 2**40, 0, 0, 3),
    ]
    df = spark.createDataFrame(rows, schemas.SNAPSHOT_LISTINGS)
    back = snapshot_plans.export_csv(spark, df, tmp_root + "/csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    header = open(next(os.path.join(tmp_root, "csv", f) for f in os.listdir(tmp_root + "/csv")
                       if f.endswith(".csv"))).readline().strip()
    assert header == ",".join(f.name for f in schemas.SNAPSHOT_LISTINGS.fields)


def test_daily_run_removes_its_staging_folders(spark, data_dir, tmp_root):
    from aluguel import session
    folder = session.shared_dir(spark)
    local = folder.removeprefix("file:")

    def staging():
        return {n for n in os.listdir(local) if n.startswith(("aluguel-page-rows-", "aluguel-daily-cards-"))} \
            if os.path.isdir(local) else set()

    before = staging()
    root = f"{data_dir}/sf0.001"
    website, day = jobs.busiest_page_day(spark, root)
    daily.daily_run(spark, tables.result_pages(spark, root), tables.sites(spark, root), website, day, tmp_root).count()
    assert staging() == before


def test_capture_writes_replace_only_their_days(spark, data_dir, tmp_root):
    from aluguel.plans import captures as capture_plans
    root = f"{data_dir}/odd"
    cards, titles, sites = tables.card_texts(spark, root), tables.search_titles(spark, root), tables.sites(spark, root)
    listings_root, rejects_root = capture_plans.write_card_captures(spark, cards, titles, sites, tmp_root)
    full_listings = spark_rows(capture_plans.read_listings(spark, listings_root))
    full_rejects = spark_rows(capture_plans.read_rejects(spark, rejects_root))
    # Rerun one website-day with its rejected cards removed: only that day changes.
    website, day = cards.select("website", "snapshot_date").orderBy("website", "snapshot_date").first()
    rejected = capture_plans.read_rejects(spark, rejects_root).where(
        (F.col("website") == website) & (F.col("snapshot_date") == day)).select(*schemas.CARD_KEY)
    one_day = (cards.where((F.col("website") == website) & (F.col("snapshot_date") == day))
               .join(rejected, schemas.CARD_KEY, "left_anti"))
    capture_plans.write_card_captures(spark, one_day, titles, sites, tmp_root)
    listings = spark_rows(capture_plans.read_listings(spark, listings_root))
    rejects = spark_rows(capture_plans.read_rejects(spark, rejects_root))
    assert listings == full_listings
    assert rejects == [r for r in full_rejects if not (r[0] == website and r[1] == day.isoformat())]
    # Rerunning everything restores the first result.
    capture_plans.write_card_captures(spark, cards, titles, sites, tmp_root)
    assert spark_rows(capture_plans.read_rejects(spark, rejects_root)) == full_rejects


def test_daily_run_report_balances(spark, data_dir):
    root = f"{data_dir}/odd"
    report = jobs.daily_run_report(spark, root).collect()
    assert report
    assert all(r["cards"] == r["listings"] + r["rejects"] for r in report)
    assert all(r["status"] in ("ok", "failed") for r in report)
    ok = [r for r in report if r["status"] == "ok"]
    assert all(r["runs"] > r["unreadable_runs"] for r in ok)
    assert sum(r["listings"] for r in ok) == jobs.backfill_daily_runs(spark, root).count()
