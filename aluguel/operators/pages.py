"""Operators over stored result pages: page keys, titles, page ranges, manifests.

Plan rules followed throughout:

* HTML is parsed where it is scanned (a narrow stage) and never shuffled;
  only small rows (keys, counts, card texts) cross the network.
* The sites profile table has one row per portal; joins against it are left to
  Spark's size-checked broadcast (``autoBroadcastJoinThreshold``), which falls
  back to a shuffle join if the table ever grows.
* Run-level results (one row per website, day and search) come from partial
  aggregations, so a hot search is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aluguel import schemas, session
from aluguel.functions import html, text

RUN_KEY, PAGE_KEY = schemas.RUN_KEY, schemas.PAGE_KEY

SELECTOR_COLUMNS = [
    "title_selector", "card_selector", "price_selector", "expenses_selector",
    "address_selector", "location_selector", "features_selector",
]


def page_key_from_url(pages: DataFrame, suffix: str = text.PAGE_SUFFIX) -> DataFrame:
    """page_id, url and the (search_url, page_no) that the URL itself encodes."""
    search_url, page_no = text.key_from_url("url", suffix)
    return pages.select("page_id", "url", search_url.alias("search_url"), page_no.alias("page_no"))


def complete_keys(pages: DataFrame, suffix: str = text.PAGE_SUFFIX) -> DataFrame:
    """``pages`` with their page key completed.

    Stored keys are kept when both parts are present; otherwise both come from
    the URL (and stay NULL when the URL does not fit the page template)."""
    url_search, url_page = text.key_from_url("url", suffix)
    stored = F.col("search_url").isNotNull() & F.col("page_no").isNotNull()
    return pages.withColumns({
        "search_url": F.when(stored, F.col("search_url")).otherwise(url_search),
        "page_no": F.when(stored, F.col("page_no")).otherwise(url_page).cast("int")})


def scan_pages(pages: DataFrame, suffix: str = text.PAGE_SUFFIX) -> DataFrame:
    """Stored pages with a complete page key."""
    return complete_keys(pages, suffix).select(
        "page_id", "website", "snapshot_date", "search_url", "page_no", "url", "http_status", "fetched_at", "html")


def has_key() -> F.Column:
    return F.col("search_url").isNotNull() & F.col("page_no").isNotNull()


def site_profile(sites: DataFrame, *columns: str) -> DataFrame:
    """The given profile columns; one row per portal."""
    return sites.select("website", *columns)


def with_profile(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach each page's site profile (selectors, page size, URL suffix)."""
    return pages.join(site_profile(sites, "page_size", "next_page_suffix", *SELECTOR_COLUMNS), "website", "left")


# Session setting: number of tasks to spread stored pages over before their HTML
# is read.  Useful for a table stored as a few large files; unset, pages are read
# where they lie and their HTML is never shuffled.
HTML_TASKS = "aluguel.html.tasks"


def spread(pages: DataFrame) -> DataFrame:
    """``pages`` dealt over as many tasks as the session's ``HTML_TASKS`` asks for."""
    tasks = pages.sparkSession.conf.get(HTML_TASKS, None)
    return pages.repartition(int(tasks)) if tasks else pages


def page_text_struct() -> F.Column:
    """The HTML reader applied to ``html`` with the profile's selector columns."""
    return html.select_text(F.col("html"), *[F.col(c) for c in SELECTOR_COLUMNS])


def select_text(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """page_id, title_text and the cards (five visible field texts each) of every
    page with HTML, read with its website's selectors."""
    parsed = with_profile(spread(pages.where(F.col("html").isNotNull())), sites).select(
        "page_id", page_text_struct().alias("parsed"))
    return parsed.select("page_id", "parsed.title_text", "parsed.cards")


def explode_cards(pages: DataFrame, sites: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per card on the stored pages: page_id, card_pos (1-based, document
    order) and the five field texts, plus any ``keep`` columns of the page.

    posexplode_outer followed by a filter makes Spark evaluate the HTML UDF
    once; exploding or filtering the UDF result directly would plan it twice."""
    parsed = with_profile(spread(pages.where(F.col("html").isNotNull())), sites).select(
        "page_id", *keep, F.posexplode_outer(page_text_struct().getField("cards")).alias("pos", "card"))
    return (parsed.where(F.col("pos").isNotNull())
                  .select("page_id", *keep, (F.col("pos") + 1).cast("int").alias("card_pos"),
                          *[F.col("card").getField(f).alias(f) for f in schemas.CARD_TEXT_FIELDS]))


def page_titles(pages: DataFrame, sites: DataFrame, grouped: bool = False) -> DataFrame:
    """page_id, title_text, result_count and page_count of every stored page
    (NULL html gives a NULL title)."""
    titled = with_profile(spread(pages), sites).select(
        "page_id", "page_size", html.title_text(F.col("html"), F.col("title_selector")).alias("title_text"))
    count = text.result_count("title_text", grouped)
    return titled.select("page_id", "title_text", count.alias("result_count"),
                         text.page_count(count, "page_size").alias("page_count"))


def first_page_counts(scanned: DataFrame, sites: DataFrame, grouped: bool = False) -> DataFrame:
    """Per run that has a stored page 1: the largest result count read from its
    page-1 titles (NULL when none is readable) and the page count it implies.

    Only page-1 rows reach the title reader, and it stops reading a page once
    the title element has closed."""
    first = scanned.where(has_key() & (F.col("page_no") == 1))
    titled = with_profile(spread(first), sites)
    title = html.title_text(F.col("html"), F.col("title_selector"))
    counts = (titled.select(*RUN_KEY, "page_size", text.result_count(title, grouped).alias("result_count"))
                    .groupBy(*RUN_KEY)
                    .agg(F.max("result_count").alias("result_count"), F.max("page_size").alias("page_size")))
    return counts.select(*RUN_KEY, "result_count",
                         text.page_count("result_count", "page_size").alias("page_count"))


def page_rows(scanned: DataFrame, sites: DataFrame, grouped: bool = False, both: bool = False,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Every keyed page with HTML read once: one row per card (card_pos and the
    five texts) plus, for pages without cards, one row with a NULL card_pos;
    page-1 rows carry ``first_page_count``, the result count read from the
    page's title, and every row its site's ``page_size``; ``both`` adds
    ``grouped_page_count``, the count with thousands dots; ``keep`` names further
    columns of the page to keep.  Works on batch and streaming input alike (the
    reader runs once per page)."""
    keyed = spread(scanned.where(has_key() & F.col("html").isNotNull()))
    parsed = with_profile(keyed, sites).select(
        "page_id", *PAGE_KEY, *keep, "page_size", page_text_struct().alias("parsed"))
    count = text.result_count(F.col("parsed.title_text"), grouped)
    rows = parsed.select(
        "page_id", *PAGE_KEY, *keep, "page_size",
        F.when(F.col("page_no") == 1, count).alias("first_page_count"),
        *([F.when(F.col("page_no") == 1, text.result_count(F.col("parsed.title_text"), True)).alias("grouped_page_count")] * both),
        F.posexplode_outer("parsed.cards").alias("pos", "card"))
    return rows.select(
        "page_id", *PAGE_KEY, *keep, "page_size", "first_page_count", *["grouped_page_count"] * both,
        (F.col("pos") + 1).cast("int").alias("card_pos"),
        *[F.col("card").getField(f).alias(f) for f in schemas.CARD_TEXT_FIELDS])


def staged_page_rows(scanned: DataFrame, sites: DataFrame, grouped: bool = False,
                     made: list[str] | None = None) -> DataFrame:
    """page_rows staged as a Parquet table in the shared checkpoint folder (an
    eager job), so the HTML is scanned and parsed once for both the page
    counts and the cards.  ``made`` collects the staging folder's path."""
    return session.stage(page_rows(scanned, sites, grouped), "page-rows", made)


def staged_first_page_counts(staged: DataFrame) -> DataFrame:
    """first_page_counts from staged page rows: one row per run with a page 1."""
    return (staged.where(F.col("page_no") == 1)
                  .groupBy(*RUN_KEY)
                  .agg(F.max("first_page_count").alias("result_count"), F.max("page_size").alias("page_size"))
                  .select(*RUN_KEY, "result_count", text.page_count("result_count", "page_size").alias("page_count")))


def staged_cards(staged: DataFrame) -> DataFrame:
    """The card rows of staged page rows, as explode_cards gives them plus the page key."""
    return staged.where(F.col("card_pos").isNotNull()).select(
        "page_id", *PAGE_KEY, "card_pos", *schemas.CARD_TEXT_FIELDS)


def search_page_counts(scanned: DataFrame, sites: DataFrame, grouped: bool = False) -> DataFrame:
    """Per run (website, snapshot_date, search_url) among keyed pages: the largest
    result count read from a page-1 title, and the page count it implies
    (both NULL when page 1 is missing or gives no count).

    The run list comes from keys alone; only page-1 HTML is read."""
    runs = scanned.where(has_key()).select(*RUN_KEY).distinct()
    return runs.join(first_page_counts(scanned, sites, grouped), RUN_KEY, "left")


def in_range(page_no: F.Column, page_count: F.Column) -> F.Column:
    return (page_no >= 1) & (page_no <= page_count)


def pages_in_range(scanned: DataFrame, counts: DataFrame) -> DataFrame:
    """page_id and key of keyed pages within 1..page_count of their run
    (``counts`` from first_page_counts or search_page_counts)."""
    keyed = scanned.where(has_key()).select("page_id", *PAGE_KEY)
    return (keyed.join(counts.select(*RUN_KEY, "page_count"), RUN_KEY)
                 .where(in_range(F.col("page_no"), F.col("page_count")))
                 .select("page_id", *PAGE_KEY))


def out_of_range_pages(scanned: DataFrame, counts: DataFrame) -> DataFrame:
    """Keyed pages the page range drops, with 'no_count' (the run's count is
    unknown) or 'past_range' (page_no beyond a known count)."""
    keyed = scanned.where(has_key()).select("page_id", *PAGE_KEY)
    joined = keyed.join(counts.select(*RUN_KEY, "page_count"), RUN_KEY, "left")
    reason = (F.when(F.col("page_count").isNull(), "no_count")
               .when(F.col("page_no") > F.col("page_count"), "past_range"))
    return (joined.select("page_id", *PAGE_KEY, reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


# Page numbers are made in two steps, so that no single array holds all of a run's.
_NUMBERS_AT_ONCE = 10_000
LARGEST_PAGE_NO = 2**31 - 1


def expected_pages(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Every page a run should have, by its page count: run key, page_no, url.

    A run whose count exceeds what ``page_no`` can hold (its title was misread, or is
    nonsense) has one row with NULL ``page_no`` and ``url``, which reports it."""
    suffixes = site_profile(sites, "next_page_suffix")
    count, at_once = F.col("page_count"), F.lit(_NUMBERS_AT_ONCE)
    starts = F.when(count <= LARGEST_PAGE_NO, F.sequence(F.lit(1).cast("bigint"), F.least(count, F.lit(LARGEST_PAGE_NO)), at_once.cast("bigint")))
    numbers = F.sequence(F.col("start").cast("int"), F.least(F.col("start") + at_once - 1, count).cast("int"))
    return (counts.where(count > 0)
                  .join(suffixes, "website", "left")
                  .select(*RUN_KEY, "page_count", "next_page_suffix", F.explode_outer(starts).alias("start"))
                  .select(*RUN_KEY, "next_page_suffix", F.explode_outer(numbers).alias("page_no"))
                  .select(*RUN_KEY, "page_no",
                          text.page_url("search_url", "page_no",
                                        F.coalesce(F.col("next_page_suffix"), F.lit(text.PAGE_SUFFIX))).alias("url")))


def missing_pages(scanned: DataFrame, counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Pages 1..n of each run with no successful fetch (status 200 and HTML);
    runs with an impossible count are reported as in ``expected_pages``."""
    fetched = (scanned.where(has_key() & (F.col("http_status") == 200) & F.col("html").isNotNull())
                      .select(*PAGE_KEY))
    return expected_pages(counts, sites).join(fetched, PAGE_KEY, "left_anti")


def latest_page_fetch(scanned: DataFrame) -> DataFrame:
    """One successful fetch per page key: the latest fetched_at, then the largest
    page_id, among status-200 rows; ``fetches`` counts all rows of the key."""
    ok = F.col("http_status") == 200
    best = F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("best")
    return (scanned.where(has_key())
                   .groupBy(*PAGE_KEY)
                   .agg(best, F.count(F.lit(1)).alias("fetches"))
                   .where(F.col("best").isNotNull())
                   .select(*PAGE_KEY, F.col("best.page_id").alias("page_id"),
                           F.col("best.fetched_at").alias("fetched_at"), "fetches"))


def quarantine_reason() -> F.Column:
    return (F.when(F.col("http_status") != 200, "bad_status")
             .when(F.col("html").isNull(), "no_html")
             .when(~has_key(), "no_key"))


def quarantine_bad_pages(scanned: DataFrame) -> DataFrame:
    """Pages that cannot yield listings, with the first reason that applies."""
    return (scanned.select("page_id", quarantine_reason().alias("reason"), "url", "http_status")
                   .where(F.col("reason").isNotNull()))


# -- DuckDB statements of the same results, over tables registered as views -----

_LATER_PAGE = r"^(.*)-pagina-([0-9]+)\.html$"
_URL_KEY = f"""(SELECT page_id, url,
    CASE WHEN regexp_matches(url, '{_LATER_PAGE}')
         THEN CASE WHEN TRY_CAST(regexp_extract(url, '{_LATER_PAGE}', 2) AS INTEGER) IS NOT NULL
                   THEN regexp_extract(url, '{_LATER_PAGE}', 1) || '.html' END
         WHEN url LIKE '%.html' THEN url END AS url_search_url,
    CASE WHEN regexp_matches(url, '{_LATER_PAGE}') THEN TRY_CAST(regexp_extract(url, '{_LATER_PAGE}', 2) AS INTEGER)
         WHEN url LIKE '%.html' THEN 1 END AS url_page_no
  FROM result_pages)"""
PAGE_KEY_FROM_URL_SQL = f"SELECT page_id, url, url_search_url AS search_url, url_page_no AS page_no FROM {_URL_KEY}"
_SCANNED = f"""(SELECT p.page_id, p.website, p.snapshot_date,
    CASE WHEN p.search_url IS NOT NULL AND p.page_no IS NOT NULL THEN p.search_url ELSE k.url_search_url END AS search_url,
    CASE WHEN p.search_url IS NOT NULL AND p.page_no IS NOT NULL THEN p.page_no ELSE k.url_page_no END AS page_no,
    p.url, p.http_status, p.fetched_at, p.html
  FROM result_pages p JOIN {_URL_KEY} k USING (page_id))"""
LATEST_PAGE_FETCH_SQL = f"""
SELECT website, snapshot_date, search_url, page_no,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE http_status = 200) AS page_id,
       CAST(max(fetched_at) FILTER (WHERE http_status = 200) AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
       count(*) AS fetches
FROM {_SCANNED} WHERE search_url IS NOT NULL AND page_no IS NOT NULL
GROUP BY website, snapshot_date, search_url, page_no
HAVING count(*) FILTER (WHERE http_status = 200) > 0"""
QUARANTINE_BAD_PAGES_SQL = f"""
SELECT page_id, CASE WHEN http_status <> 200 THEN 'bad_status' WHEN html IS NULL THEN 'no_html'
                     WHEN search_url IS NULL OR page_no IS NULL THEN 'no_key' END AS reason, url, http_status
FROM {_SCANNED}
WHERE http_status <> 200 OR html IS NULL OR search_url IS NULL OR page_no IS NULL"""
SEARCH_COVERAGE_SQL = f"""
SELECT s.search_id, s.website, s.search_url, s.active, count(DISTINCT p.snapshot_date) AS days,
       count(p.page_id) AS pages, min(p.snapshot_date) AS first_day, max(p.snapshot_date) AS last_day
FROM searches s LEFT JOIN (SELECT * FROM {_SCANNED} WHERE page_no IS NOT NULL) p ON p.search_url = s.search_url
GROUP BY s.search_id, s.website, s.search_url, s.active"""
