"""The card-capture extract: browser-captured card texts -> listings and rejects.

Captured cards are collapsed to one row per card key, limited to the page
range their run's title gives, classified, and written as two tables
partitioned by website and day (``listings`` and ``rejects``).  A rerun
replaces exactly the days present in its input, including days that now
have no rows in one of the two tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import schemas, session
from aluguel.operators import captures
from aluguel.operators import cards as card_ops
from aluguel.sources import storage

CARD_KEY = schemas.CARD_KEY
LISTINGS = "listings"
REJECTS = "rejects"


def write_card_captures(spark: SparkSession, card_texts: DataFrame, search_titles: DataFrame,
                        sites: DataFrame, out_root: str) -> tuple[str, str]:
    """Classify in-range captured cards and write listings and rejects under
    ``out_root``; returns the two table paths."""
    made: list[str] = []
    listings_root, rejects_root = f"{out_root}/{LISTINGS}", f"{out_root}/{REJECTS}"
    try:
        classified = session.stage(captures.extract_card_captures(card_texts, search_titles, sites), "captures", made)
        good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
        counts = classified.groupBy(*schemas.DAY_KEY).agg(F.count_if(good).alias("listings"), F.count_if(bad).alias("rejects"))
        # Days come from the input, so a day whose cards are now all out of range is replaced too.
        per_day = card_texts.select(*schemas.DAY_KEY).distinct().join(counts, schemas.DAY_KEY, "left").collect()
        fine = ("search_url", "page_no", "card_pos")
        storage.write_partitioned(card_ops.valid_listings(classified, CARD_KEY), listings_root, cluster_by=fine)
        storage.write_partitioned(card_ops.rejected_cards(classified, CARD_KEY), rejects_root, cluster_by=fine)
        for root, column, schema in ((listings_root, "listings", schemas.DAILY_LISTINGS), (rejects_root, "rejects", schemas.DAILY_REJECTS)):
            empty = [(r["website"], r["snapshot_date"]) for r in per_day if not r[column]]
            storage.empty_stale_partitions(spark, root, empty, schema)
    finally:
        session.remove_staged(spark, made)
    return listings_root, rejects_root


def read_listings(spark: SparkSession, listings_root: str) -> DataFrame:
    return storage.read_partitioned(spark, listings_root, schemas.DAILY_LISTINGS).select(
        *[f.name for f in schemas.DAILY_LISTINGS.fields])


def read_rejects(spark: SparkSession, rejects_root: str) -> DataFrame:
    return storage.read_partitioned(spark, rejects_root, schemas.DAILY_REJECTS).select(
        *[f.name for f in schemas.DAILY_REJECTS.fields])
