"""The extract: stored result pages -> typed listings, as one Spark plan.

Plan shape (``extract_listings``)::

    scan result_pages (declared schema, filters pushed down)
      -> complete the page key from the URL where it is missing
      -> [narrow] read every keyed page's cards with its site's selectors (Arrow UDF)
      -> join the small per-run page counts (read from page-1 titles; partial
         aggregation, broadcast at run time when small, skew-split otherwise)
      -> keep pages 1..page_count, classify cards, keep the valid ones

HTML is parsed in the scan stage and dropped there; the only shuffles carry
card texts and run counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aluguel import schemas, session
from aluguel.operators import captures, history
from aluguel.operators import cards as card_ops
from aluguel.operators import pages as page_ops

PAGE_KEY = schemas.PAGE_KEY
Patterns = Mapping[str, tuple[str, int | None]]
LISTING_KEY = ["page_id", "card_pos", *PAGE_KEY]


def classified_page_cards(scanned: DataFrame, sites: DataFrame, grouped: bool = False,
                          counts: DataFrame | None = None, patterns: Patterns | None = None) -> DataFrame:
    """In-range cards of keyed pages with listing columns, reason and texts."""
    if counts is None:
        counts = page_ops.first_page_counts(scanned, sites, grouped)
    cards = page_ops.explode_cards(scanned.where(page_ops.has_key()), sites, keep=tuple(PAGE_KEY))
    cards = captures.cards_in_range(cards, counts)
    return card_ops.classify(cards, LISTING_KEY, grouped, patterns)


def staged_classified_cards(scanned: DataFrame, sites: DataFrame, grouped: bool = False,
                            patterns: Patterns | None = None) -> DataFrame:
    """classified_page_cards computed from staged_page_rows (one HTML scan)."""
    return _classified_rows(page_ops.staged_page_rows(scanned, sites, grouped), grouped, patterns)


def _classified_rows(staged: DataFrame, grouped: bool, patterns: Patterns | None = None) -> DataFrame:
    counts = page_ops.staged_first_page_counts(staged)
    cards = captures.cards_in_range(page_ops.staged_cards(staged), counts)
    return card_ops.classify(cards, LISTING_KEY, grouped, patterns)


def extract_listings(result_pages: DataFrame, sites: DataFrame, grouped: bool = False,
                     staged: bool = False, patterns: Patterns | None = None) -> DataFrame:
    """Valid listings of in-range pages: page_id, card_pos, page key, eight columns.

    Every fetch contributes (repeated fetches included).  Runs whose page 1
    yields no count contribute nothing; they are reported, not fatal.
    ``grouped`` reads counts, rents, fees and areas with thousands groups.
    ``patterns`` maps further column names to (pattern with one captured digit
    run, value without a match), read from each card's features text.

    ``staged=True`` reads and parses the HTML once and stages the card rows
    in the shared checkpoint folder (an eager job) before the page range is
    applied: the choice for whole-table runs.  The default keeps one lazy
    plan, which scans the page table twice (once for page-1 titles) but lets
    filters added later by the caller reach the scan."""
    scanned = page_ops.scan_pages(result_pages)
    classified = (staged_classified_cards(scanned, sites, grouped, patterns) if staged
                  else classified_page_cards(scanned, sites, grouped, patterns=patterns))
    return card_ops.valid_listings(classified, LISTING_KEY, card_ops.extra_columns(patterns))


def grouped_reading_changes(result_pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Listings that reading numbers with thousands groups would gain, lose or
    change, with both readings; the pages are parsed once."""
    staged = session.stage(page_ops.page_rows(page_ops.scan_pages(result_pages), sites, both=True), "page-rows")
    corrected = staged.withColumn("first_page_count", F.col("grouped_page_count"))
    return history.reading_changes(card_ops.valid_listings(_classified_rows(staged, False), LISTING_KEY),
                                   card_ops.valid_listings(_classified_rows(corrected, True), LISTING_KEY), PAGE_KEY)


def union_pages(result_pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Valid listings of every stored page (no page range; keys may be NULL),
    ordered by page key, card and page_id.

    A global sort reads its input twice, so the parsed listings are staged before it."""
    scanned = page_ops.scan_pages(result_pages)
    cards = page_ops.explode_cards(scanned, sites, keep=tuple(PAGE_KEY))
    listings = session.stage(card_ops.valid_listings(card_ops.classify(cards, LISTING_KEY), LISTING_KEY), "all-listings")
    return listings.orderBy(*[F.col(c).asc_nulls_first() for c in (*PAGE_KEY, "card_pos", "page_id")])


def search_pages(result_pages: DataFrame, search_url: str, day: dt.date) -> DataFrame:
    """The stored pages of one search on one day.

    The stored key may be missing (it is then read from the URL), so the scan
    keeps such rows too; the exact filter follows the key completion."""
    maybe = ((F.col("search_url") == search_url) | F.col("search_url").isNull() | F.col("page_no").isNull())
    scanned = page_ops.scan_pages(result_pages.where((F.col("snapshot_date") == F.lit(day)) & maybe))
    return scanned.where(F.col("search_url") == search_url)


EXPORT_COLUMNS = ["page_no", "card_pos", *schemas.LISTING_COLUMNS]


def search_listings(result_pages: DataFrame, sites: DataFrame, search_url: str, day: dt.date) -> DataFrame:
    """extract_listings restricted to one search and day."""
    scanned = search_pages(result_pages, search_url, day)
    return card_ops.valid_listings(classified_page_cards(scanned, sites), LISTING_KEY)
