"""Declared schemas of the input tables and of every table the jobs produce.

Inputs are always read with these schemas, never inferred, so that a drifted
or partially empty file cannot change a column's type between days.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITES = struct(
    ("website", S), ("display_name", S), ("base_url", S), ("page_size", I),
    ("next_page_suffix", S), ("price_selector", S), ("expenses_selector", S),
    ("address_selector", S), ("location_selector", S), ("features_selector", S),
    ("title_selector", S), ("card_selector", S),
)

SEARCHES = struct(
    ("search_id", L), ("website", S), ("search_url", S), ("city", S), ("state", S),
    ("listing_kind", S), ("created_on", DATE), ("active", B),
)

RESULT_PAGES = struct(
    ("page_id", L), ("website", S), ("snapshot_date", DATE), ("search_url", S),
    ("page_no", I), ("url", S), ("http_status", I), ("fetched_at", TS),
    ("stored_at", TS), ("html", S),
)

CARD_TEXT_FIELDS = ("price_text", "expenses_text", "address_text", "location_text", "features_text")

CARD_TEXTS = struct(
    ("website", S), ("snapshot_date", DATE), ("search_url", S), ("page_no", I),
    ("card_pos", I), *[(c, S) for c in CARD_TEXT_FIELDS], ("captured_at", TS),
)

SEARCH_TITLES = struct(
    ("website", S), ("snapshot_date", DATE), ("search_url", S), ("title_text", S),
    ("captured_at", TS),
)

RAW_SNAPSHOTS = struct(
    ("source_path", S), ("price", D), ("condominium", D), ("address", S),
    ("neighborhood", S), ("area", D), ("bedrooms", D), ("bathrooms", L), ("garage", D),
)

SNAPSHOT_FILES = struct(("file_id", L), ("source_path", S), ("content", T.BinaryType()))

INPUTS = {
    "sites": SITES,
    "searches": SEARCHES,
    "result_pages": RESULT_PAGES,
    "card_texts": CARD_TEXTS,
    "search_titles": SEARCH_TITLES,
    "raw_snapshots": RAW_SNAPSHOTS,
    "snapshot_files": SNAPSHOT_FILES,
}

# Key columns.
RUN_KEY = ["website", "snapshot_date", "search_url"]
PAGE_KEY = RUN_KEY + ["page_no"]
CARD_KEY = PAGE_KEY + ["card_pos"]
DAY_KEY = ["website", "snapshot_date"]

# The eight columns of a listing, in the order the legacy daily extract wrote them.
LISTING_FIELDS = struct(
    ("price", D), ("condominium", D), ("address", S), ("neighborhood", S),
    ("area", L), ("bedrooms", L), ("bathrooms", L), ("garage", L),
)
LISTING_COLUMNS = [f.name for f in LISTING_FIELDS.fields]

CARD_TEXT = struct(*[(c, S) for c in CARD_TEXT_FIELDS])

# A listing in a dated snapshot: website and day plus the eight columns.
SNAPSHOT_LISTINGS = struct(("website", S), ("snapshot_date", DATE), *[(f.name, f.dataType) for f in LISTING_FIELDS.fields])

# Listings of one day with their card position, as the daily job stores them.
DAILY_LISTINGS = struct(
    ("website", S), ("snapshot_date", DATE), ("search_url", S), ("page_no", I), ("card_pos", I),
    *[(f.name, f.dataType) for f in LISTING_FIELDS.fields],
)

DAILY_REJECTS = struct(
    ("website", S), ("snapshot_date", DATE), ("search_url", S), ("page_no", I), ("card_pos", I),
    ("reason", S), *[(c, S) for c in CARD_TEXT_FIELDS],
)
