"""Operators over browser-captured card texts and result titles.

``card_texts`` holds the rendered texts of each card as a browser captured
them, one row per capture; a card may be delivered more than once, always as
an exact copy.  ``search_titles`` holds each run's result-count title, also
possibly repeated.  Everything here first collapses those copies by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aluguel import schemas
from aluguel.functions import text
from aluguel.operators import cards as card_ops
from aluguel.operators.pages import in_range, site_profile

CARD_KEY, RUN_KEY = schemas.CARD_KEY, schemas.RUN_KEY


def distinct_cards(card_texts: DataFrame) -> DataFrame:
    """One row per card key (website, snapshot_date, search_url, page_no, card_pos).

    Copies are exact, so keeping any one of them is the same as keeping all
    distinct rows; deduplicating on the key alone hashes less data."""
    return card_texts.dropDuplicates(CARD_KEY)


def run_titles(search_titles: DataFrame) -> DataFrame:
    """One row per captured run with its title text (copies collapse)."""
    return search_titles.dropDuplicates(RUN_KEY).select(*RUN_KEY, "title_text")


def run_counts(search_titles: DataFrame, sites: DataFrame, grouped: bool = False) -> DataFrame:
    """Per captured run: result_count read from its title and the page_count it implies."""
    sizes = site_profile(sites, "page_size")
    count = text.result_count("title_text", grouped)
    return (run_titles(search_titles).join(sizes, "website", "left")
            .select(*RUN_KEY, count.alias("result_count"),
                    text.page_count(count, "page_size").alias("page_count")))


def cards_in_range(cards: DataFrame, counts: DataFrame) -> DataFrame:
    """Cards whose page lies within 1..page_count of their run (runs without a
    count, or with count 0, keep nothing)."""
    return (cards.join(counts.select(*RUN_KEY, "page_count"), RUN_KEY)
                 .where(in_range(F.col("page_no"), F.col("page_count")))
                 .drop("page_count"))


def duplicate_cards(card_texts: DataFrame) -> DataFrame:
    """Card keys delivered two or more times, with the number of copies."""
    return (card_texts.groupBy(*CARD_KEY).agg(F.count(F.lit(1)).alias("copies"))
                      .where(F.col("copies") >= 2))


def unreadable_searches(search_titles: DataFrame) -> DataFrame:
    """Captured runs whose title yields no result count, with that title."""
    return (run_titles(search_titles)
            .where(text.result_count("title_text").isNull()))


def classified_captures(card_texts: DataFrame, grouped: bool = False) -> DataFrame:
    """Distinct captured cards with their listing columns and reject reason."""
    return card_ops.classify(distinct_cards(card_texts), CARD_KEY, grouped)


def extract_card_captures(card_texts: DataFrame, search_titles: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct in-range captured cards, classified: listing columns, reason, texts."""
    counts = run_counts(search_titles, sites)
    return card_ops.classify(cards_in_range(distinct_cards(card_texts), counts), CARD_KEY)


# -- DuckDB statements of the same results, over tables registered as views -----

_KEY = "website, snapshot_date, search_url, page_no, card_pos"
_TEXTS = "price_text, expenses_text, address_text, location_text, features_text"
_DISTINCT_CARDS = f"(SELECT DISTINCT {_KEY}, {_TEXTS} FROM card_texts)"


def _run_counts_sql(grouped: bool = False) -> str:
    count = text.sql_long("t.title_text", text.COUNT_GROUPED if grouped else text.COUNT, dots=grouped)
    return f"""(SELECT t.website, t.snapshot_date, t.search_url, t.title_text, {count} AS result_count,
               {text.sql_page_count(count, 's.page_size')} AS page_count
        FROM (SELECT DISTINCT website, snapshot_date, search_url, title_text FROM search_titles) t
        LEFT JOIN sites s ON s.website = t.website)"""


_CLASSIFIED = f"""(SELECT {_KEY}, {text.SQL_LISTING_COLUMNS}, {text.SQL_REJECT_REASON} AS reason, {_TEXTS}
        FROM {_DISTINCT_CARDS})"""

_IN_RANGE = f"""(SELECT c.* FROM {_CLASSIFIED} c JOIN {_run_counts_sql()} r
        ON c.website = r.website AND c.snapshot_date = r.snapshot_date AND c.search_url = r.search_url
        WHERE c.page_no BETWEEN 1 AND r.page_count)"""

RESULT_COUNT_SQL = f"SELECT website, snapshot_date, search_url, result_count FROM {_run_counts_sql()}"
PAGE_COUNT_SQL = f"SELECT website, snapshot_date, search_url, page_count FROM {_run_counts_sql()}"
RESULT_COUNT_GROUPED_SQL = (
    f"SELECT website, snapshot_date, search_url, result_count, page_count FROM {_run_counts_sql(True)}")
UNREADABLE_SEARCHES_SQL = (
    f"SELECT website, snapshot_date, search_url, title_text FROM {_run_counts_sql()} WHERE result_count IS NULL")
PAGE_URLS_SQL = f"""
SELECT r.website, r.snapshot_date, r.search_url, CAST(n AS INTEGER) AS page_no,
       CASE WHEN n = 1 THEN r.search_url
            ELSE (CASE WHEN r.search_url LIKE '%.html' THEN left(r.search_url, length(r.search_url) - 5)
                       ELSE r.search_url END)
                 || replace(coalesce(s.next_page_suffix, '-pagina-{{n}}.html'), '{{n}}', CAST(n AS VARCHAR)) END AS url
FROM {_run_counts_sql()} r LEFT JOIN sites s ON s.website = r.website,
     range(1, r.page_count + 1) AS g(n)
WHERE r.page_count > 0"""
CAPTURED_CARDS_IN_RANGE_SQL = f"SELECT {_KEY} FROM {_IN_RANGE}"
DUPLICATE_CARDS_SQL = f"SELECT {_KEY}, count(*) AS copies FROM card_texts GROUP BY ALL HAVING count(*) >= 2"
EXTRACT_FIELDS_SQL = f"""SELECT {_KEY},
    {text.sql_long('features_text', text.AREA)} AS area,
    {text.sql_long('features_text', text.BEDROOMS)} AS bedrooms,
    {text.sql_long('features_text', text.BATHROOMS, 1)} AS bathrooms,
    {text.sql_long('features_text', text.GARAGE)} AS garage
FROM {_DISTINCT_CARDS}"""
LISTING_RECORD_SQL = f"SELECT {_KEY}, {text.SQL_LISTING_COLUMNS} FROM {_DISTINCT_CARDS}"
_EIGHT = "price, condominium, address, neighborhood, area, bedrooms, bathrooms, garage"
VALID_LISTINGS_SQL = f"SELECT {_KEY}, {_EIGHT} FROM {_CLASSIFIED} WHERE reason IS NULL"
REJECTED_CARDS_SQL = f"SELECT {_KEY}, reason, {_TEXTS} FROM {_CLASSIFIED} WHERE reason IS NOT NULL"
EXTRACT_CARD_CAPTURES_SQL = f"SELECT {_KEY}, {_EIGHT} FROM {_IN_RANGE} WHERE reason IS NULL"
CAPTURE_REJECTS_SQL = f"SELECT {_KEY}, reason, {_TEXTS} FROM {_IN_RANGE} WHERE reason IS NOT NULL"
PARSE_PRICE_SQL = f"SELECT {_KEY}, {text.sql_money('price_text')} AS price FROM {_DISTINCT_CARDS}"
PARSE_CONDOMINIUM_SQL = f"SELECT {_KEY}, {text.sql_money('expenses_text')} AS condominium FROM {_DISTINCT_CARDS}"
PARSE_PRICE_GROUPED_SQL = f"SELECT {_KEY}, {text.sql_money('price_text', True)} AS price FROM {_DISTINCT_CARDS}"
PARSE_CONDOMINIUM_GROUPED_SQL = (
    f"SELECT {_KEY}, {text.sql_money('expenses_text', True)} AS condominium FROM {_DISTINCT_CARDS}")
PARSE_AREA_SQL = f"SELECT {_KEY}, {text.sql_long('features_text', text.AREA)} AS area FROM {_DISTINCT_CARDS}"
PARSE_AREA_GROUPED_SQL = (
    f"SELECT {_KEY}, {text.sql_long('features_text', text.AREA_GROUPED, dots=True)} AS area FROM {_DISTINCT_CARDS}")
PARSE_BEDROOMS_SQL = f"SELECT {_KEY}, {text.sql_long('features_text', text.BEDROOMS)} AS bedrooms FROM {_DISTINCT_CARDS}"
PARSE_BATHROOMS_SQL = (
    f"SELECT {_KEY}, {text.sql_long('features_text', text.BATHROOMS, 1)} AS bathrooms FROM {_DISTINCT_CARDS}")
PARSE_GARAGE_SQL = f"SELECT {_KEY}, {text.sql_long('features_text', text.GARAGE)} AS garage FROM {_DISTINCT_CARDS}"
STRIP_TEXT_SQL = (f"SELECT {_KEY}, {text.sql_strip('address_text')} AS address, "
                  f"{text.sql_strip('location_text')} AS neighborhood FROM {_DISTINCT_CARDS}")
REJECT_REASON_COUNTS_SQL = (f"SELECT website, snapshot_date, reason, count(*) AS cards FROM {_CLASSIFIED} "
                            f"WHERE reason IS NOT NULL GROUP BY ALL")
CARD_BALANCE_CHECK_SQL = f"""
SELECT r.website, r.snapshot_date, r.rows, c.cards, c.listings, c.rejects,
       c.cards = c.listings + c.rejects AS balanced
FROM (SELECT website, snapshot_date, count(*) AS rows FROM card_texts GROUP BY ALL) r
JOIN (SELECT website, snapshot_date, count(*) AS cards, count(*) FILTER (WHERE reason IS NULL) AS listings,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejects
      FROM {_CLASSIFIED} GROUP BY ALL) c USING (website, snapshot_date)"""
CROSS_PAGE_DUPLICATES_SQL = f"""
SELECT website, snapshot_date, search_url, {_EIGHT}, count(*) AS cards, count(DISTINCT page_no) AS pages
FROM {_CLASSIFIED} WHERE reason IS NULL
GROUP BY website, snapshot_date, search_url, {_EIGHT} HAVING count(*) >= 2"""
SEARCH_COMPLETENESS_SQL = f"""
SELECT r.website, r.snapshot_date, r.search_url, r.result_count, g.result_count AS result_count_grouped,
       count(c.card_pos) AS captured_cards,
       count(c.card_pos) FILTER (WHERE c.page_no BETWEEN 1 AND r.page_count) AS cards_in_range,
       count(c.card_pos) FILTER (WHERE c.page_no BETWEEN 1 AND r.page_count AND c.reason IS NULL) AS listings
FROM {_run_counts_sql()} r
JOIN {_run_counts_sql(True)} g USING (website, snapshot_date, search_url)
LEFT JOIN {_CLASSIFIED} c
  ON c.website = r.website AND c.snapshot_date = r.snapshot_date AND c.search_url = r.search_url
GROUP BY r.website, r.snapshot_date, r.search_url, r.result_count, g.result_count"""
RENT_SUMMARY_BY_NEIGHBORHOOD_SQL = f"""
SELECT website, snapshot_date, neighborhood, count(*) AS listings, min(price) AS min_price,
       max(price) AS max_price, median(price) AS median_price, avg(condominium) AS avg_condominium
FROM {_IN_RANGE} WHERE reason IS NULL GROUP BY ALL"""
