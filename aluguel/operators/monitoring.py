"""Quality and coverage reports for the extraction, per website and day or per run.

Each report is a handful of partial aggregations over keys and flags; the
only wide rows touched are the card texts, and only once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aluguel import schemas
from aluguel.operators import captures, pages
from aluguel.operators import cards as card_ops

CARD_KEY, RUN_KEY, DAY_KEY = schemas.CARD_KEY, schemas.RUN_KEY, schemas.DAY_KEY


def _count_if(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def reject_reason_counts(classified: DataFrame) -> DataFrame:
    """Rejected cards per website, day and reason (classified cards are distinct)."""
    return (classified.where(F.col("reason").isNotNull())
                      .groupBy(*DAY_KEY, "reason")
                      .agg(F.count(F.lit(1)).alias("cards")))


def card_balance_check(card_texts: DataFrame) -> DataFrame:
    """Per website and day: rows, distinct cards, listings, rejects, and whether
    every distinct card became exactly one of a listing or a reject."""
    texts = schemas.CARD_TEXT_FIELDS
    per_card = (card_texts.groupBy(*CARD_KEY)
                .agg(F.count(F.lit(1)).alias("copies"), *[F.any_value(c).alias(c) for c in texts]))
    classified = card_ops.classify(per_card.withColumnRenamed("copies", "_copies"), CARD_KEY + ["_copies"])
    day = (classified.groupBy(*DAY_KEY)
           .agg(F.sum("_copies").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("cards"),
                _count_if(F.col("reason").isNull()).alias("listings"),
                _count_if(F.col("reason").isNotNull()).alias("rejects")))
    return day.withColumn("balanced", F.col("cards") == F.col("listings") + F.col("rejects"))


def cross_page_duplicates(classified: DataFrame) -> DataFrame:
    """Listing values shown on two or more distinct cards of one run."""
    group = [*RUN_KEY, *schemas.LISTING_COLUMNS]
    return (classified.where(F.col("reason").isNull())
                      .groupBy(*group)
                      .agg(F.count(F.lit(1)).alias("cards"), F.countDistinct("page_no").alias("pages"))
                      .where(F.col("cards") >= 2))


def run_summary(scanned: DataFrame, sites: DataFrame) -> DataFrame:
    """Per website and day: runs, unreadable runs, pages, in-range pages, cards on
    in-range pages, listings and rejects, as the extract sees them.

    The HTML is read once (staged page rows); everything else uses keys."""
    staged = pages.staged_page_rows(scanned, sites)
    first = pages.staged_first_page_counts(staged)
    all_runs = scanned.where(pages.has_key()).select(*RUN_KEY).distinct()
    counts = all_runs.join(first, RUN_KEY, "left")
    day_pages = scanned.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("pages"))
    runs = counts.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("runs"),
                                        _count_if(F.col("result_count").isNull()).alias("unreadable_runs"))
    in_range = (pages.pages_in_range(scanned, first)
                .groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("pages_in_range")))
    cards = captures.cards_in_range(pages.staged_cards(staged), first)
    classified = card_ops.classify(cards, ["page_id", "card_pos", *schemas.PAGE_KEY])
    card_counts = (classified.groupBy(*DAY_KEY)
                   .agg(F.count(F.lit(1)).alias("cards"),
                        _count_if(F.col("reason").isNull()).alias("listings")))
    out = (day_pages.join(runs, DAY_KEY, "left").join(in_range, DAY_KEY, "left")
                    .join(card_counts, DAY_KEY, "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        *DAY_KEY,
        F.coalesce("runs", zero).alias("runs"),
        F.coalesce("unreadable_runs", zero).alias("unreadable_runs"),
        "pages",
        F.coalesce("pages_in_range", zero).alias("pages_in_range"),
        F.coalesce("cards", zero).alias("cards"),
        F.coalesce("listings", zero).alias("listings"),
        (F.coalesce("cards", zero) - F.coalesce("listings", zero)).alias("rejects"),
    )


def search_completeness(card_texts: DataFrame, search_titles: DataFrame, sites: DataFrame) -> DataFrame:
    """Per captured run: advertised result count (as read, and corrected) against
    the distinct cards captured, those within the page range, and listings."""
    counts = captures.run_counts(search_titles, sites)
    grouped = captures.run_counts(search_titles, sites, grouped=True).select(
        *RUN_KEY, F.col("result_count").alias("result_count_grouped"))
    # Counted per page first, so a large search joins its count with few rows, not with every card.
    per_page = (captures.classified_captures(card_texts).groupBy(*RUN_KEY, "page_no")
                .agg(F.count(F.lit(1)).alias("cards"), _count_if(F.col("reason").isNull()).alias("valid")))
    within = pages.in_range(F.col("page_no"), F.col("page_count"))
    per_run = (per_page.join(counts.select(*RUN_KEY, "page_count"), RUN_KEY).groupBy(*RUN_KEY)
               .agg(F.sum("cards").alias("captured_cards"), F.sum(F.when(within, F.col("cards"))).alias("cards_in_range"),
                    F.sum(F.when(within, F.col("valid"))).alias("listings")))
    zero = F.lit(0).cast("bigint")
    return (counts.join(grouped, RUN_KEY, "left").join(per_run, RUN_KEY, "left")
                  .select(*RUN_KEY, "result_count", "result_count_grouped",
                          *[F.coalesce(c, zero).alias(c) for c in ("captured_cards", "cards_in_range", "listings")]))


def _present(field: str):
    return lambda card: card.getField(field).isNotNull()


def selector_hit_rates(scanned: DataFrame, sites: DataFrame) -> DataFrame:
    """Per website and day over fetched pages: how often each selector matched."""
    ok = scanned.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    parsed = pages.with_profile(pages.spread(ok), sites).select(
        *DAY_KEY, pages.page_text_struct().alias("parsed"))
    cards = F.col("parsed.cards")
    found = {f"{f.removesuffix('_text')}_found": F.size(F.filter(cards, _present(f)))
             for f in schemas.CARD_TEXT_FIELDS}
    per_page = parsed.select(*DAY_KEY, F.col("parsed.title_text").isNotNull().alias("titled"),
                             F.size(cards).alias("cards"), *[v.alias(k) for k, v in found.items()])
    return per_page.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("pages"), _count_if(F.col("titled")).alias("titled_pages"),
        F.sum("cards").cast("bigint").alias("cards"),
        *[F.sum(k).cast("bigint").alias(k) for k in found])


def late_arrivals(result_pages: DataFrame) -> DataFrame:
    """Per website and day: stored pages, pages stored 24 hours or more after
    fetching, and the largest delay in whole seconds."""
    delay_us = F.unix_micros("stored_at") - F.unix_micros("fetched_at")
    return (result_pages.groupBy(*DAY_KEY)
            .agg(F.count(F.lit(1)).alias("pages"),
                 _count_if(delay_us >= 24 * 3600 * 1_000_000).alias("late_pages"),
                 F.max(F.floor(delay_us / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds")))


def search_coverage(searches: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per saved search: days and pages stored for it, first and last day."""
    per_url = (scanned.where(pages.has_key())
               .groupBy("search_url")
               .agg(F.countDistinct("snapshot_date").alias("days"), F.count(F.lit(1)).alias("pages"),
                    F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day")))
    zero = F.lit(0).cast("bigint")
    return (searches.select("search_id", "website", "search_url", "active")
                    .join(per_url, "search_url", "left")
                    .select("search_id", "website", "search_url", "active",
                            F.coalesce("days", zero).alias("days"), F.coalesce("pages", zero).alias("pages"),
                            "first_day", "last_day"))


# -- DuckDB statements of the same results, over tables registered as views -----

LATE_ARRIVALS_SQL = """
SELECT website, snapshot_date, count(*) AS pages,
       count(*) FILTER (WHERE epoch_us(stored_at) - epoch_us(fetched_at) >= 86400000000) AS late_pages,
       max(floor((epoch_us(stored_at) - epoch_us(fetched_at)) / 1000000))::BIGINT AS max_delay_seconds
FROM result_pages GROUP BY website, snapshot_date"""
