"""Every job whose result SQL can state, compared row for row with DuckDB.

The DuckDB statements live beside each job's code; here both sides run over
the same stored tables (sf0.01 and the odd tables with nulls, repeated rows
and repeated keys) and are compared as multisets."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from aluguel import jobs
from aluguel.operators import captures, history, monitoring, pages
from aluguel.sources import snapshots
from conftest import duck

CASES = {
    "result_count": (jobs.result_count, captures.RESULT_COUNT_SQL),
    "page_count": (jobs.page_count, captures.PAGE_COUNT_SQL),
    "result_count_grouped": (jobs.result_count_grouped, captures.RESULT_COUNT_GROUPED_SQL),
    "unreadable_searches": (jobs.unreadable_searches, captures.UNREADABLE_SEARCHES_SQL),
    "page_urls": (jobs.page_urls, captures.PAGE_URLS_SQL),
    "captured_cards_in_range": (jobs.captured_cards_in_range, captures.CAPTURED_CARDS_IN_RANGE_SQL),
    "duplicate_cards": (jobs.duplicate_cards, captures.DUPLICATE_CARDS_SQL),
    "extract_fields": (jobs.extract_fields, captures.EXTRACT_FIELDS_SQL),
    "listing_record": (jobs.listing_record, captures.LISTING_RECORD_SQL),
    "valid_listings": (jobs.valid_listings, captures.VALID_LISTINGS_SQL),
    "rejected_cards": (jobs.rejected_cards, captures.REJECTED_CARDS_SQL),
    "extract_card_captures": (jobs.extract_card_captures, captures.EXTRACT_CARD_CAPTURES_SQL),
    "capture_rejects": (jobs.capture_rejects, captures.CAPTURE_REJECTS_SQL),
    "parse_price": (jobs.parse_price, captures.PARSE_PRICE_SQL),
    "parse_condominium": (jobs.parse_condominium, captures.PARSE_CONDOMINIUM_SQL),
    "parse_price_grouped": (jobs.parse_price_grouped, captures.PARSE_PRICE_GROUPED_SQL),
    "parse_condominium_grouped": (jobs.parse_condominium_grouped, captures.PARSE_CONDOMINIUM_GROUPED_SQL),
    "parse_area": (jobs.parse_area, captures.PARSE_AREA_SQL),
    "parse_area_grouped": (jobs.parse_area_grouped, captures.PARSE_AREA_GROUPED_SQL),
    "parse_bedrooms": (jobs.parse_bedrooms, captures.PARSE_BEDROOMS_SQL),
    "parse_bathrooms": (jobs.parse_bathrooms, captures.PARSE_BATHROOMS_SQL),
    "parse_garage": (jobs.parse_garage, captures.PARSE_GARAGE_SQL),
    "strip_text": (jobs.strip_text, captures.STRIP_TEXT_SQL),
    "reject_reason_counts": (jobs.reject_reason_counts, captures.REJECT_REASON_COUNTS_SQL),
    "stream_reject_counts": (jobs.stream_reject_counts, captures.REJECT_REASON_COUNTS_SQL),
    "card_balance_check": (jobs.card_balance_check, captures.CARD_BALANCE_CHECK_SQL),
    "cross_page_duplicates": (jobs.cross_page_duplicates, captures.CROSS_PAGE_DUPLICATES_SQL),
    "search_completeness": (jobs.search_completeness, captures.SEARCH_COMPLETENESS_SQL),
    "rent_summary_by_neighborhood": (jobs.rent_summary_by_neighborhood, captures.RENT_SUMMARY_BY_NEIGHBORHOOD_SQL),
    "combine_snapshots": (jobs.combine_snapshots, snapshots.COMBINE_SNAPSHOTS_SQL),
    "write_parquet": (jobs.write_parquet, snapshots.COMBINE_SNAPSHOTS_SQL),
    "write_csv": (jobs.write_csv, snapshots.COMBINE_SNAPSHOTS_SQL),
    "scan_parquet": (jobs.scan_parquet, snapshots.SCAN_PARQUET_SQL),
    "distinct_snapshot_rows": (jobs.distinct_snapshot_rows, history.DISTINCT_SNAPSHOT_ROWS_SQL),
    "price_per_sqm_by_neighborhood": (jobs.price_per_sqm_by_neighborhood, history.PRICE_PER_SQM_BY_NEIGHBORHOOD_SQL),
    "top_neighborhoods": (jobs.top_neighborhoods, history.TOP_NEIGHBORHOODS_SQL),
    "late_arrivals": (jobs.late_arrivals, monitoring.LATE_ARRIVALS_SQL),
    "page_key_from_url": (jobs.page_key_from_url, pages.PAGE_KEY_FROM_URL_SQL),
    "latest_page_fetch": (jobs.latest_page_fetch, pages.LATEST_PAGE_FETCH_SQL),
    "quarantine_bad_pages": (jobs.quarantine_bad_pages, pages.QUARANTINE_BAD_PAGES_SQL),
    "search_coverage": (jobs.search_coverage, pages.SEARCH_COVERAGE_SQL),
}


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 6)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    df = job(spark, root)
    con = duck(root)
    expected = duck_rows(con, sql)
    cols = [d[0] for d in con.execute(sql).description]
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
