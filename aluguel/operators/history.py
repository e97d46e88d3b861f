"""Analyses across daily listing snapshots: repeats, rent statistics, changes.

Statistics use partial (map-side) aggregation.  Exact medians are read from
per-value counts ranked by a window, which sorts and spills, so a hot group
costs disk rather than memory; approximate quantiles and distinct counts keep
fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aluguel import schemas, session
from aluguel.functions import text
from aluguel.sources import snapshots as snapshot_source

DAY_KEY, LISTING = schemas.DAY_KEY, schemas.LISTING_COLUMNS

# The columns that identify a listing from one day to the next: everything but
# the rent and the building fee, which are what may change.
IDENTITY_COLUMNS = ["address", "neighborhood", "area", "bedrooms", "bathrooms", "garage"]


def distinct_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct (website, day, eight listing values) with how often each appeared."""
    return snapshots.groupBy(*DAY_KEY, *LISTING).agg(F.count(F.lit(1)).alias("copies"))


def rent_summary_by_neighborhood(listings: DataFrame) -> DataFrame:
    """Per website, day and location line: listings, min/max/median rent, mean fee."""
    group = [*DAY_KEY, "neighborhood"]
    # The captures are read once: all figures come from one row per group and price.
    per_price = session.stage(listings.groupBy(*group, "price").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("condominium").alias("fees"), F.count("condominium").alias("fee_rows")), "rents")
    stats = (per_price.groupBy(*group)
             .agg(F.sum("rows").alias("listings"), F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                  F.try_divide(F.sum("fees"), F.sum("fee_rows")).alias("avg_condominium")))
    median = exact_median(per_price, group, "price", "median_price", "rows").alias("m")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in group]
    return (stats.alias("s").join(median, same)
                 .select(*[F.col(f"s.{c}") for c in group], "s.listings", "s.min_price", "s.max_price",
                         "m.median_price", "s.avg_condominium"))


def exact_median(df: DataFrame, group: list[str], value: str, name: str, weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values
    for an even count) without holding a group's values in memory.

    Values are first counted per (group, value) with partial aggregation.  Slices
    of the value range, each about a thousandth wide, are counted next; they are few, whatever
    the group's size.  Only the values of the slice that holds the median are then ranked.
    ``weight`` names a column saying how many rows a row stands for."""
    counts = (df.groupBy(*group, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_c"))
              .withColumn("_slice", F.floor(F.signum(value) * F.log1p(F.abs(value)) * 1_000)))  # rises with the value
    upwards = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (counts.groupBy(*group, "_slice").agg(F.sum("_c").alias("_in"))
              .withColumn("_below", F.sum("_in").over(upwards) - F.col("_in"))
              .withColumn("_n", F.sum("_in").over(Window.partitionBy(*group)))
              .withColumn("_k1", F.floor((F.col("_n") + 1) / 2))
              .withColumn("_k2", F.floor(F.col("_n") / 2) + 1)
              .where((F.col("_below") < F.col("_k2")) & (F.col("_k1") <= F.col("_below") + F.col("_in"))))
    key = [*group, "_slice"]
    near = (counts.alias("v").join(slices.alias("s"), [F.col(f"v.{c}").eqNullSafe(F.col(f"s.{c}")) for c in key])
            .select("v.*", "s._below", "s._k1", "s._k2"))
    ordered = Window.partitionBy(*key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (near.withColumn("_hi", F.col("_below") + F.sum("_c").over(ordered))
                  .withColumn("_lo", F.col("_hi") - F.col("_c") + 1))

    def covers(rank: str) -> F.Column:
        return (F.col("_lo") <= F.col(rank)) & (F.col(rank) <= F.col("_hi"))

    middle = (ranked.where(covers("_k1") | covers("_k2"))
                    .groupBy(*group)
                    .agg(F.max(F.when(covers("_k1"), F.col(value))).alias("_m1"),
                         F.max(F.when(covers("_k2"), F.col(value))).alias("_m2")))
    return middle.select(*group, ((F.col("_m1") + F.col("_m2")) / 2).cast("double").alias(name))


def price_per_sqm_by_neighborhood(snapshots: DataFrame) -> DataFrame:
    """Per website and location line over all days: median rent per square metre."""
    rows = snapshots.where(F.col("area") > 0).withColumn("_ppsqm", F.col("price") / F.col("area"))
    stats = (rows.groupBy("website", "neighborhood")
             .agg(F.count(F.lit(1)).alias("listings"), F.countDistinct("snapshot_date").alias("days")))
    median = exact_median(rows, ["website", "neighborhood"], "_ppsqm", "median_price_per_sqm").alias("m")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("website", "neighborhood")]
    return (stats.alias("s").join(median, same)
                 .select("s.website", "s.neighborhood", "s.listings", "m.median_price_per_sqm", "s.days"))


QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def approx_rent_quantiles(snapshots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per website and day: row count and approximate 10th/50th/90th percentile rents."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (snapshots.groupBy(*DAY_KEY)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*DAY_KEY, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))]))


def approx_distinct_listings(snapshots: DataFrame, log_size: int = 14) -> DataFrame:
    """Per website and day: rows and the number of distinct listings (NULLs
    equal to NULLs), never above the row count.

    One theta sketch of ``2 ** log_size`` hashes per group: exact for groups
    with fewer distinct listings, within about 1% beyond.  It takes each listing's
    JSON form, whose field names keep apart rows that differ only in which
    column is NULL."""
    listing = F.to_json(F.struct(*LISTING)).alias("_listing")
    return (snapshots.select(*DAY_KEY, listing).groupBy(*DAY_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.expr(f"theta_sketch_estimate(theta_sketch_agg(_listing, {log_size}))").alias("_n"))
            .select(*DAY_KEY, "rows", F.least("_n", "rows").alias("distinct_listings")))


def top_neighborhoods(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """The k location lines with the most rows per website and day (ties by name).

    The window runs over one row per (website, day, neighborhood), after the
    count, so its partitions are as small as the number of neighbourhoods."""
    counts = snapshots.groupBy(*DAY_KEY, "neighborhood").agg(F.count(F.lit(1)).alias("listings"))
    order = Window.partitionBy(*DAY_KEY).orderBy(F.col("listings").desc(), F.col("neighborhood").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= k)
                  .select(*DAY_KEY, F.col("rank").cast("int").alias("rank"), "neighborhood", "listings"))


def _daily_presence(listings: DataFrame, scope: list[str]) -> DataFrame:
    """One row per (scope, day, listing identity) with its lowest rent that day.

    It is read three times (days, today, the day before), so it is staged
    once in the shared checkpoint folder instead of recomputing the listings
    behind it each time."""
    presence = (listings.groupBy(*scope, "snapshot_date", *IDENTITY_COLUMNS)
                .agg(F.min("price").alias("price")))
    return session.stage(presence, "presence")


def _consecutive_days(presence: DataFrame, scope: list[str]) -> DataFrame:
    """Each captured day of a scope with the previous captured day of that scope."""
    days = presence.select(*scope, "snapshot_date").distinct()
    order = Window.partitionBy(*scope).orderBy("snapshot_date")
    return (days.withColumn("previous_date", F.lag("snapshot_date").over(order))
                .where(F.col("previous_date").isNotNull()))


def new_and_gone_listings(listings: DataFrame, scope: list[str]) -> DataFrame:
    """Listings that appear ('new') or disappear ('gone') between consecutive
    captured days of a scope (a search, or a website).

    A listing is identified by its address, location line, area and room
    counts; rent changes are reported by ``price_changes`` instead."""
    presence = _daily_presence(listings, scope)
    pairs = _consecutive_days(presence, scope)
    ident = [*scope, *IDENTITY_COLUMNS]
    eq = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ident]

    today = presence.alias("a").join(pairs.alias("p"), [*scope, "snapshot_date"])
    before = presence.alias("b")
    new = (today.join(before, [*eq, F.col("b.snapshot_date") == F.col("p.previous_date")], "left_anti")
                .select(*[F.col(f"a.{c}") for c in scope], F.col("a.snapshot_date"), F.col("p.previous_date"),
                        F.lit("new").alias("change"), *[F.col(f"a.{c}") for c in IDENTITY_COLUMNS], F.col("a.price")))

    nxt = pairs.select(*scope, F.col("previous_date").alias("snapshot_date"), F.col("snapshot_date").alias("next_date"))
    yesterday = presence.alias("a").join(nxt.alias("p"), [*scope, "snapshot_date"])
    gone = (yesterday.join(before, [*eq, F.col("b.snapshot_date") == F.col("p.next_date")], "left_anti")
                     .select(*[F.col(f"a.{c}") for c in scope], F.col("p.next_date").alias("snapshot_date"),
                             F.col("a.snapshot_date").alias("previous_date"), F.lit("gone").alias("change"),
                             *[F.col(f"a.{c}") for c in IDENTITY_COLUMNS], F.col("a.price")))
    return new.unionByName(gone)


def price_changes(listings: DataFrame, scope: list[str]) -> DataFrame:
    """Listings present on two consecutive captured days of a scope whose rent
    changed, with the old and new rent."""
    presence = _daily_presence(listings, scope)
    pairs = _consecutive_days(presence, scope)
    ident = [*scope, *IDENTITY_COLUMNS]
    today = presence.alias("a").join(pairs.alias("p"), [*scope, "snapshot_date"])
    before = presence.alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ident]
    cond.append(F.col("b.snapshot_date") == F.col("p.previous_date"))
    return (today.join(before, cond)
                 .where(F.col("a.price") != F.col("b.price"))
                 .select(*[F.col(f"a.{c}") for c in scope], F.col("a.snapshot_date"), F.col("p.previous_date"),
                         *[F.col(f"a.{c}") for c in IDENTITY_COLUMNS],
                         F.col("b.price").alias("old_price"), F.col("a.price").alias("new_price")))


def property_history(snapshots: DataFrame) -> DataFrame:
    """Per property (website, address and location line, compared without case
    or spacing): first and last day on offer, number of days, lowest rent on the
    first and last day, and whether the website's latest day still shows it.

    Rows without an address identify no property, but count for the latest day.
    Rows collapse to one per property and day first, staged for both uses."""
    key = ["website", "address", "neighborhood"]
    daily = session.stage(
        snapshots.select("website", text.folded_text("address").alias("address"),
                         text.folded_text("neighborhood").alias("neighborhood"), "snapshot_date", "price")
        .groupBy(*key, "snapshot_date").agg(F.min("price").alias("price")), "property-days")
    latest = daily.groupBy("website").agg(F.max("snapshot_date").alias("latest"))
    return (daily.where("address <> ''").groupBy(*key)
            .agg(F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"),
                 F.count("snapshot_date").alias("days"), F.min_by("price", "snapshot_date").alias("first_price"),
                 F.max_by("price", "snapshot_date").alias("last_price"))
            .join(latest, "website")
            .select(*key, "first_day", "last_day", "days", "first_price", "last_price",
                    (F.col("last_day") == F.col("latest")).alias("on_offer")))


def rent_trend(snapshots: DataFrame) -> DataFrame:
    """Per month and location line (compared without case or spacing), and per
    month over all (location NULL): rows, median rent and that of the month before.

    Everything comes from one staged count of rows per month, location and rent."""
    group = ["month", "location"]
    counts = session.stage(
        snapshots.select(F.trunc("snapshot_date", "month").alias("month"),
                         F.coalesce(text.folded_text("neighborhood"), F.lit("")).alias("location"), "price")
        .groupBy(*group, "price").agg(F.count(F.lit(1)).alias("n")), "rent-counts")
    counts = counts.unionByName(counts.withColumn("location", F.lit(None).cast("string")))
    listings = counts.groupBy(*group).agg(F.sum("n").alias("listings"))
    median = exact_median(counts.where("price IS NOT NULL"), group, "price", "median_price", weight="n")
    months = session.stage(listings.alias("s").join(
        median.alias("m"), [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in group], "left")
        .select("s.month", "s.location", "s.listings", "m.median_price"), "rent-months")
    before = months.select(F.add_months("month", 1).alias("month"), "location",
                           F.col("median_price").alias("previous_median_price"))
    return (months.alias("s").join(before.alias("b"), [F.col(f"s.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group], "left")
            .select("s.month", "s.location", "s.listings", "s.median_price", "b.previous_median_price"))


def current_listings(listings: DataFrame, counts: DataFrame, searches: DataFrame) -> DataFrame:
    """What is on offer now: distinct listings of every active search's newest
    run with a readable result count (``counts``), with the number of searches
    that show each and the latest day it was seen.

    An older run never stands in for a newest one without listings."""
    search = ["website", "search_url"]
    newest = (counts.where("result_count IS NOT NULL").groupBy(*search).agg(F.max("snapshot_date").alias("snapshot_date"))
              .join(searches.where("active").select(*search).distinct(), search))
    return (listings.join(newest, schemas.RUN_KEY).groupBy("website", *LISTING, "search_url")
            .agg(F.max("snapshot_date").alias("seen")).groupBy("website", *LISTING)
            .agg(F.count("search_url").alias("searches"), F.max("seen").alias("last_seen")))


def reading_changes(current: DataFrame, corrected: DataFrame, page_key: list[str]) -> DataFrame:
    """Cards that two readings of the same pages take differently: ``gained`` or
    ``lost`` by the corrected one, or ``changed`` in rent, fee or area."""
    card, values = ["page_id", "card_pos"], ["price", "condominium", "area"]
    old, new = current.alias("o"), corrected.alias("n")
    was, now = F.col("o.page_id").isNotNull(), F.col("n.page_id").isNotNull()
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    return (old.join(new, [F.col(f"o.{c}") == F.col(f"n.{c}") for c in card], "full").where(~(was & now & same))
            .select(*[F.coalesce(f"o.{c}", f"n.{c}").alias(c) for c in (*card, *page_key)],
                    F.when(~was, "gained").when(~now, "lost").otherwise("changed").alias("change"),
                    *[F.col(f"o.{c}") for c in values], *[F.col(f"n.{c}").alias(f"new_{c}") for c in values]))


# -- DuckDB statements of the same results, over tables registered as views -----

_COMBINED = f"({snapshot_source.COMBINE_SNAPSHOTS_SQL})"
_EIGHT = ", ".join(LISTING)

DISTINCT_SNAPSHOT_ROWS_SQL = f"""
SELECT website, snapshot_date, {_EIGHT}, count(*) AS copies FROM {_COMBINED}
GROUP BY website, snapshot_date, {_EIGHT}"""
PRICE_PER_SQM_BY_NEIGHBORHOOD_SQL = f"""
SELECT website, neighborhood, count(*) AS listings, median(price / area) AS median_price_per_sqm,
       count(DISTINCT snapshot_date) AS days
FROM {_COMBINED} WHERE area > 0 GROUP BY website, neighborhood"""
TOP_NEIGHBORHOODS_SQL = f"""
SELECT website, snapshot_date, CAST(rank AS INTEGER) AS rank, neighborhood, listings FROM (
  SELECT *, row_number() OVER (PARTITION BY website, snapshot_date
                               ORDER BY listings DESC, neighborhood COLLATE "binary" ASC) AS rank
  FROM (SELECT website, snapshot_date, neighborhood, count(*) AS listings FROM {_COMBINED} GROUP BY ALL))
WHERE rank <= 5"""


def rent_by_city(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Per website, day, city, state and listing kind (rent or holiday): the
    number of listings, their median rent and the median rent per square
    metre (over listings with an area), using the saved search each listing
was captured from.  Nationwide searches have no city or state."""
    group = [*DAY_KEY, "city", "state", "listing_kind"]
    places = searches.select("search_url", "city", "state", "listing_kind")
    located = session.stage(listings.join(places, "search_url", "left").select(*group, "price", "area"), "located-listings")
    stats = located.groupBy(*group).agg(F.count(F.lit(1)).alias("listings"))
    median = exact_median(located, group, "price", "median_price").alias("m")
    per_sqm = exact_median(located.where(F.col("area") > 0).withColumn("_ppsqm", F.col("price") / F.col("area")),
                           group, "_ppsqm", "median_price_per_sqm").alias("q")
    def same(other: str) -> list[F.Column]:
        return [F.col(f"s.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in group]

    return (stats.alias("s").join(median, same("m")).join(per_sqm, same("q"), "left")
             .select(*[F.col(f"s.{c}") for c in group], "s.listings", "m.median_price", "q.median_price_per_sqm"))
