"""Every named job as a function of ``(spark, tables_root)``.

``tables_root`` is a folder holding the input tables as ``<name>.parquet``
(``result_pages``, ``sites``, ``searches``, ``card_texts``,
``search_titles``, ``raw_snapshots``).  Each function reads what it needs with
declared schemas and returns a DataFrame; jobs that write (snapshots, exports,
the daily run) write below a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back.

Jobs that take a website and day pick them from the data when called this
way: the website and day with the most stored first pages (page jobs), or the
largest stored snapshot (snapshot jobs).  Call the functions of
``aluguel.plans`` directly to choose them yourself.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import schemas, session
from aluguel.operators import captures, history, monitoring
from aluguel.operators import cards as card_ops
from aluguel.operators import pages as page_ops
from aluguel.plans import captures as capture_plans
from aluguel.functions import text
from aluguel.plans import daily, export, extract, page_store, reruns
from aluguel.plans import snapshots as snapshot_plans
from aluguel.sources import snapshots, tables
from aluguel.streaming import pages as page_stream
from aluguel.streaming import rejects as reject_stream

CARD_KEY = schemas.CARD_KEY


def job(fn: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Mark a job entry point: it first applies the job settings
    (``aluguel.session.JOB_CONF``) to the session it runs in."""
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(session.configure(spark), root)
    return run


# -- parameter defaults ------------------------------------------------------

def busiest_page_day(spark: SparkSession, root: str) -> tuple[str, dt.date]:
    """The (website, day) with the most successfully fetched first pages.

    Reads keys and statuses only, never the HTML column."""
    scanned = page_ops.scan_pages(tables.result_pages(spark, root))
    row = (scanned.where((F.col("page_no") == 1) & (F.col("http_status") == 200))
                  .groupBy("website", "snapshot_date").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("n").desc(), "website", "snapshot_date").first())
    if row is None:
        raise ValueError("no stored first page to choose a day from")
    return row["website"], row["snapshot_date"]


def busiest_search_day(spark: SparkSession, root: str) -> tuple[str, dt.date]:
    """The (search_url, day) with the most stored pages."""
    scanned = page_ops.scan_pages(tables.result_pages(spark, root))
    row = (scanned.where(page_ops.has_key())
                  .groupBy("search_url", "snapshot_date").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("n").desc(), "search_url", "snapshot_date").first())
    if row is None:
        raise ValueError("no stored page to choose a search from")
    return row["search_url"], row["snapshot_date"]


def largest_snapshot(spark: SparkSession, root: str) -> tuple[str, dt.date]:
    """The (website, day) of the stored snapshot with the most rows."""
    row = (snapshots.combine_snapshots(tables.raw_snapshots(spark, root))
           .groupBy("website", "snapshot_date").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "website", "snapshot_date").first())
    if row is None:
        raise ValueError("no stored snapshot")
    return row["website"], row["snapshot_date"]


def _scanned(spark: SparkSession, root: str) -> DataFrame:
    return page_ops.scan_pages(tables.result_pages(spark, root))


def _combined(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.combine_snapshots(tables.raw_snapshots(spark, root))


def _classified_captures(spark: SparkSession, root: str, grouped: bool = False) -> DataFrame:
    return captures.classified_captures(tables.card_texts(spark, root), grouped)


def _capture_listings(spark: SparkSession, root: str) -> DataFrame:
    classified = captures.extract_card_captures(
        tables.card_texts(spark, root), tables.search_titles(spark, root), tables.sites(spark, root))
    return card_ops.valid_listings(classified, CARD_KEY)


# -- stored result pages -------------------------------------------------------

@job
def extract_listings(spark: SparkSession, root: str) -> DataFrame:
    """Stored result pages -> valid typed listings of in-range pages (the flagship)."""
    return extract.extract_listings(tables.result_pages(spark, root), tables.sites(spark, root), staged=True)


@job
def extract_listings_grouped(spark: SparkSession, root: str) -> DataFrame:
    """The extract with thousands groups and centavos understood."""
    return extract.extract_listings(tables.result_pages(spark, root), tables.sites(spark, root), grouped=True,
                                    staged=True)


@job
def extract_listings_with_patterns(spark: SparkSession, root: str) -> DataFrame:
    """The extract with two more columns: total and usable area, where a portal states them apart."""
    patterns = {"total_area": (text.TOTAL_AREA, None), "usable_area": (text.USABLE_AREA, None)}
    return extract.extract_listings(tables.result_pages(spark, root), tables.sites(spark, root), staged=True,
                                    patterns=patterns)


@job
def grouped_reading_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings the corrected number reading would gain, lose or change."""
    return extract.grouped_reading_changes(tables.result_pages(spark, root), tables.sites(spark, root))


@job
def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages with a complete page key (read from the URL where missing)."""
    return _scanned(spark, root)


@job
def page_key_from_url(spark: SparkSession, root: str) -> DataFrame:
    """The page key each stored page's URL encodes."""
    return page_ops.page_key_from_url(tables.result_pages(spark, root))


@job
def latest_page_fetch(spark: SparkSession, root: str) -> DataFrame:
    """One successful fetch per page key, with the number of fetches."""
    return page_ops.latest_page_fetch(_scanned(spark, root))


@job
def select_text(spark: SparkSession, root: str) -> DataFrame:
    """Title text and card field texts of every stored page with HTML."""
    return page_ops.select_text(tables.result_pages(spark, root), tables.sites(spark, root))


@job
def explode_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing card on the stored pages."""
    return page_ops.explode_cards(tables.result_pages(spark, root), tables.sites(spark, root))


@job
def page_titles(spark: SparkSession, root: str) -> DataFrame:
    """Each stored page's title with the result and page counts read from it."""
    return page_ops.page_titles(tables.result_pages(spark, root), tables.sites(spark, root))


@job
def search_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stored run: result and page counts from page 1's title."""
    return page_ops.search_page_counts(_scanned(spark, root), tables.sites(spark, root))


@job
def pages_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages within their run's page range."""
    scanned = _scanned(spark, root)
    return page_ops.pages_in_range(scanned, page_ops.first_page_counts(scanned, tables.sites(spark, root)))


@job
def out_of_range_pages(spark: SparkSession, root: str) -> DataFrame:
    """Keyed stored pages the page range drops, with the reason."""
    scanned = _scanned(spark, root)
    return page_ops.out_of_range_pages(scanned, page_ops.first_page_counts(scanned, tables.sites(spark, root)))


@job
def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages each stored run should have but has no successful fetch for."""
    scanned, sites = _scanned(spark, root), tables.sites(spark, root)
    return page_ops.missing_pages(scanned, page_ops.first_page_counts(scanned, sites), sites)


@job
def quarantine_bad_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages that cannot yield listings, written to a side table and returned."""
    bad = page_ops.quarantine_bad_pages(_scanned(spark, root))
    path = session.scratch_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


@job
def union_pages(spark: SparkSession, root: str) -> DataFrame:
    """Valid listings of every stored page, in page and card order."""
    return extract.union_pages(tables.result_pages(spark, root), tables.sites(spark, root))


@job
def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per website and day, the counts a daily run reports."""
    return monitoring.run_summary(_scanned(spark, root), tables.sites(spark, root))


@job
def selector_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per website and day, how often each selector found its element."""
    return monitoring.selector_hit_rates(_scanned(spark, root), tables.sites(spark, root))


@job
def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per website and day, how late stored pages arrived."""
    return monitoring.late_arrivals(tables.result_pages(spark, root))


@job
def search_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per saved search, the days and pages stored for it."""
    return monitoring.search_coverage(tables.searches(spark, root), _scanned(spark, root))


# -- the daily job -------------------------------------------------------------

@job
def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily job for the busiest stored website and day; processed listings."""
    website, day = busiest_page_day(spark, root)
    out = session.scratch_path(spark, "daily")
    return daily.daily_run(spark, tables.result_pages(spark, root), tables.sites(spark, root), website, day, out)


@job
def daily_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects the daily job writes for the busiest stored website and day."""
    website, day = busiest_page_day(spark, root)
    out = session.scratch_path(spark, "daily")
    daily.daily_run(spark, tables.result_pages(spark, root), tables.sites(spark, root), website, day, out)
    return daily.daily_rejects(spark, out, website, day)


@job
def backfill_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """The daily job over every stored day of the busiest website."""
    website, _ = busiest_page_day(spark, root)
    pages = tables.result_pages(spark, root)
    bounds = pages.where(F.col("website") == website).agg(
        F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi")).first()
    out = session.scratch_path(spark, "backfill")
    listings, _ = daily.backfill(spark, pages, tables.sites(spark, root), website, bounds["lo"], bounds["hi"], out)
    return listings


@job
def daily_run_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily job over every stored day of the busiest website; the run
    report it writes: status, fetched and chosen pages, runs, unreadable
    runs, cards, listings and rejects per day."""
    website, _ = busiest_page_day(spark, root)
    pages = tables.result_pages(spark, root)
    bounds = pages.where(F.col("website") == website).agg(
        F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi")).first()
    out = session.scratch_path(spark, "backfill")
    daily.backfill(spark, pages, tables.sites(spark, root), website, bounds["lo"], bounds["hi"], out)
    return daily.run_reports(spark, out, website)


@job
def store_pages(spark: SparkSession, root: str) -> DataFrame:
    """All stored result pages taken into a page store by website and day; its manifest."""
    path = session.scratch_path(spark, "page-store")
    page_store.store_pages(tables.result_pages(spark, root), path)
    return page_store.manifest(page_store.read_store(spark, path))


@job
def rerun_late_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily job of every day at its time, then again for the days with late
    pages; those days with their listings before and after."""
    out, pages, sites = session.scratch_path(spark, "reruns"), tables.result_pages(spark, root), tables.sites(spark, root)
    made: list[str] = []
    try:
        rows = reruns.parse_pages(pages, sites, made)
        reruns.run_on_schedule(spark, pages, sites, out, rows)
        return reruns.rerun_late_days(spark, pages, sites, out, rows)
    finally:
        session.remove_staged(spark, made)


@job
def local_extract_export(spark: SparkSession, root: str) -> DataFrame:
    """One search's listings of one day exported as CSV and Parquet; the CSV read back."""
    search_url, day = busiest_search_day(spark, root)
    out = session.scratch_path(spark, "export")
    return export.local_extract_export(spark, tables.result_pages(spark, root), tables.sites(spark, root),
                                       search_url, day, out)


# -- captured card texts and titles -------------------------------------------

def _capture_counts(spark: SparkSession, root: str, grouped: bool = False) -> DataFrame:
    return captures.run_counts(tables.search_titles(spark, root), tables.sites(spark, root), grouped)


@job
def result_count(spark: SparkSession, root: str) -> DataFrame:
    """Result count of each captured run, read from its title."""
    return _capture_counts(spark, root).select(*schemas.RUN_KEY, "result_count")


@job
def page_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of result pages of each captured run."""
    return _capture_counts(spark, root).select(*schemas.RUN_KEY, "page_count")


@job
def result_count_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Result and page counts with thousands dots understood."""
    return _capture_counts(spark, root, grouped=True)


@job
def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Fetch manifest: the URL of every page each captured run should have."""
    return page_ops.expected_pages(_capture_counts(spark, root), tables.sites(spark, root))


@job
def unreadable_searches(spark: SparkSession, root: str) -> DataFrame:
    """Captured runs whose title gives no result count."""
    return captures.unreadable_searches(tables.search_titles(spark, root))


@job
def captured_cards_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Distinct captured card keys within their run's page range."""
    cards = captures.distinct_cards(tables.card_texts(spark, root)).select(*CARD_KEY)
    return captures.cards_in_range(cards, _capture_counts(spark, root))


@job
def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """The feature pattern table applied to each distinct captured card."""
    cards = captures.distinct_cards(tables.card_texts(spark, root))
    fields = card_ops.extract_fields("features_text")
    return cards.select(*CARD_KEY, *[v.alias(k) for k, v in fields.items()])


@job
def listing_record(spark: SparkSession, root: str) -> DataFrame:
    """The typed eight-column record of every distinct captured card."""
    return card_ops.listing_record(captures.distinct_cards(tables.card_texts(spark, root)), CARD_KEY)


@job
def valid_listings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct captured cards that make a valid listing."""
    return card_ops.valid_listings(_classified_captures(spark, root), CARD_KEY)


@job
def rejected_cards(spark: SparkSession, root: str) -> DataFrame:
    """Distinct captured cards that cannot become listings, with the reason."""
    return card_ops.rejected_cards(_classified_captures(spark, root), CARD_KEY)


@job
def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected captured cards per website, day and reason."""
    return monitoring.reject_reason_counts(_classified_captures(spark, root))


@job
def card_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Per website and day, distinct cards = listings + rejects."""
    return monitoring.card_balance_check(tables.card_texts(spark, root))


@job
def duplicate_cards(spark: SparkSession, root: str) -> DataFrame:
    """Captured cards delivered more than once."""
    return captures.duplicate_cards(tables.card_texts(spark, root))


@job
def cross_page_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Listing values shown on several cards of one run."""
    return monitoring.cross_page_duplicates(_classified_captures(spark, root))


@job
def search_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Advertised result counts against captured cards, per run."""
    return monitoring.search_completeness(tables.card_texts(spark, root), tables.search_titles(spark, root),
                                          tables.sites(spark, root))


@job
def extract_card_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captured cards -> listings and rejects written by day; the listings read back."""
    out = session.scratch_path(spark, "captures")
    listings_root, _ = capture_plans.write_card_captures(
        spark, tables.card_texts(spark, root), tables.search_titles(spark, root), tables.sites(spark, root), out)
    return capture_plans.read_listings(spark, listings_root)


@job
def capture_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects side table of the card-capture extract, read back."""
    out = session.scratch_path(spark, "captures")
    _, rejects_root = capture_plans.write_card_captures(
        spark, tables.card_texts(spark, root), tables.search_titles(spark, root), tables.sites(spark, root), out)
    return capture_plans.read_rejects(spark, rejects_root)


@job
def rent_summary_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Daily rent statistics per website and location line of captured listings."""
    return history.rent_summary_by_neighborhood(_capture_listings(spark, root))


def _card_scalar(spark: SparkSession, root: str, name: str, column) -> DataFrame:
    cards = captures.distinct_cards(tables.card_texts(spark, root))
    return cards.select(*CARD_KEY, column.alias(name))


@job
def parse_price(spark: SparkSession, root: str) -> DataFrame:
    """Rent of each distinct captured card, with the legacy number quirks."""
    return _card_scalar(spark, root, "price", text.parse_money("price_text"))


@job
def parse_condominium(spark: SparkSession, root: str) -> DataFrame:
    """Building fee of each distinct captured card."""
    return _card_scalar(spark, root, "condominium", text.parse_money("expenses_text"))


@job
def parse_area(spark: SparkSession, root: str) -> DataFrame:
    """Floor area of each distinct captured card, with the digit quirk."""
    return _card_scalar(spark, root, "area", text.parse_area("features_text"))


@job
def parse_bedrooms(spark: SparkSession, root: str) -> DataFrame:
    """Bedroom count of each distinct captured card."""
    return _card_scalar(spark, root, "bedrooms", text.parse_bedrooms("features_text"))


@job
def parse_bathrooms(spark: SparkSession, root: str) -> DataFrame:
    """Bathroom count of each distinct captured card (1 when not stated)."""
    return _card_scalar(spark, root, "bathrooms", text.parse_bathrooms("features_text"))


@job
def parse_garage(spark: SparkSession, root: str) -> DataFrame:
    """Parking spaces of each distinct captured card (NULL when not stated)."""
    return _card_scalar(spark, root, "garage", text.parse_garage("features_text"))


@job
def parse_price_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Rent with thousands groups and centavos understood."""
    return _card_scalar(spark, root, "price", text.parse_money("price_text", grouped=True))


@job
def parse_condominium_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Building fee with thousands groups and centavos understood."""
    return _card_scalar(spark, root, "condominium", text.parse_money("expenses_text", grouped=True))


@job
def parse_area_grouped(spark: SparkSession, root: str) -> DataFrame:
    """Floor area with thousands groups and decimal commas understood."""
    return _card_scalar(spark, root, "area", text.parse_area("features_text", grouped=True))


@job
def strip_text(spark: SparkSession, root: str) -> DataFrame:
    """Address and location lines of each distinct captured card, trimmed."""
    cards = captures.distinct_cards(tables.card_texts(spark, root))
    return cards.select(*CARD_KEY, text.strip_text("address_text").alias("address"),
                        text.strip_text("location_text").alias("neighborhood"))


# -- stored snapshots ----------------------------------------------------------

@job
def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The raw snapshot table exactly as stored."""
    return tables.scan_parquet(spark, tables.table_path(root, "raw_snapshots"))


@job
def combine_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All stored snapshot rows, typed, with website and day as columns."""
    return _combined(spark, root)


def _snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.combine_snapshots(snapshots.unpack_snapshot_files(tables.snapshot_files(spark, root)))


@job
def read_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """All listing rows of the snapshots kept as whole files, typed alike."""
    return _snapshot_files(spark, root)


@job
def property_history(spark: SparkSession, root: str) -> DataFrame:
    """How long each property was on offer and how its rent moved, over all stored snapshots."""
    return history.property_history(_snapshot_files(spark, root).unionByName(_combined(spark, root)))


@job
def rent_trend(spark: SparkSession, root: str) -> DataFrame:
    """Median rent per month and location line, and overall, beside the month before."""
    return history.rent_trend(_snapshot_files(spark, root).unionByName(_combined(spark, root)))


@job
def scan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The largest stored snapshot (one website, one day), typed."""
    website, day = largest_snapshot(spark, root)
    return snapshots.scan_snapshot(tables.raw_snapshots(spark, root), website, day)


@job
def promote_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the largest stored raw snapshot to the processed stage; return it."""
    website, day = largest_snapshot(spark, root)
    out = session.scratch_path(spark, "processed")
    return snapshot_plans.promote_snapshot(spark, tables.raw_snapshots(spark, root), website, day, out)


@job
def write_parquet(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots written partitioned by website and day, read back."""
    out = session.scratch_path(spark, "snapshots")
    return snapshot_plans.write_snapshots(spark, _combined(spark, root), out)


@job
def overwrite_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots written by day, then the largest day replaced by its distinct rows."""
    website, day = largest_snapshot(spark, root)
    out = session.scratch_path(spark, "snapshots")
    combined = _combined(spark, root)
    snapshot_plans.write_snapshots(spark, combined, out)
    replacement = snapshot_plans.day_replacement(combined, website, day)
    return snapshot_plans.overwrite_snapshot(spark, replacement, out, website, day)


@job
def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots exported as headed CSV, read back."""
    out = session.scratch_path(spark, "csv")
    return snapshot_plans.export_csv(spark, _combined(spark, root), out)


@job
def distinct_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of each website-day snapshot with their repeat counts."""
    return history.distinct_snapshot_rows(_combined(spark, root))


@job
def price_per_sqm_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Median rent per square metre per website and location line."""
    return history.price_per_sqm_by_neighborhood(_combined(spark, root))


@job
def approx_rent_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate rent percentiles per website and day."""
    return history.approx_rent_quantiles(_combined(spark, root))


@job
def approx_distinct_listings(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listings per website and day."""
    return history.approx_distinct_listings(_combined(spark, root))


@job
def top_neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    """The five busiest location lines per website and day."""
    return history.top_neighborhoods(_combined(spark, root))


@job
def rent_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Daily median rent and rent per square metre per city, state and listing kind."""
    return history.rent_by_city(_capture_listings(spark, root), tables.searches(spark, root))


@job
def current_listings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listings on offer in the newest readable run of each active saved search."""
    return history.current_listings(_capture_listings(spark, root), _capture_counts(spark, root), tables.searches(spark, root))


@job
def new_and_gone_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings appearing or disappearing between consecutive captured days of a search."""
    return history.new_and_gone_listings(_capture_listings(spark, root), ["website", "search_url"])


@job
def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose rent changed between consecutive captured days of a search."""
    return history.price_changes(_capture_listings(spark, root), ["website", "search_url"])


@job
def snapshot_new_and_gone(spark: SparkSession, root: str) -> DataFrame:
    """Listings appearing or disappearing between consecutive stored snapshots of a website."""
    return history.new_and_gone_listings(_combined(spark, root), ["website"])


@job
def snapshot_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose rent changed between consecutive stored snapshots of a website."""
    return history.price_changes(_combined(spark, root), ["website"])



# -- streams -------------------------------------------------------------------

@job
def extract_listings_stream(spark: SparkSession, root: str) -> DataFrame:
    """The streaming extract run over everything stored so far; its output read back."""
    out = session.scratch_path(spark, "stream-listings")
    query = page_stream.start(spark, tables.read_stream(spark, root, "result_pages"), tables.sites(spark, root),
                              f"{out}/listings", f"{out}/_checkpoint")
    query.awaitTermination()
    return page_stream.read_output(spark, f"{out}/listings")


@job
def stream_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running reject counts over all captures stored so far; the totals read back."""
    out = session.scratch_path(spark, "stream-rejects")
    query = reject_stream.start(spark, tables.read_stream(spark, root, "card_texts"),
                                f"{out}/counts", f"{out}/_checkpoint")
    query.awaitTermination()
    return reject_stream.read_counts(spark, f"{out}/counts")
