"""Card texts -> typed listing records, validity and reject reasons.

All of it is built-in expressions over the five field texts, so any table of
cards (parsed from stored pages or captured by a browser) goes through the
same code.  NULL text means the element was absent, '' that it was present
but empty; only the former rejects a card.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aluguel import schemas
from aluguel.functions import text

# The legacy extract's feature pattern table: output column -> (pattern
# with one captured digit run, value when the pattern does not match).
FEATURE_PATTERNS: dict[str, tuple[str, int | None]] = {
    "area": (text.AREA, None),
    "bedrooms": (text.BEDROOMS, None),
    "bathrooms": (text.BATHROOMS, 1),
    "garage": (text.GARAGE, None),
}

# Reject reasons in the order the legacy extract checked them: the five
# element lookups first, then reading the price.
REJECT_REASONS = (
    "missing_price", "missing_expenses", "missing_address", "missing_location",
    "missing_features", "unparseable_price",
)


def extract_fields(texts: Column | str, patterns: Mapping[str, tuple[str, int | None]] = FEATURE_PATTERNS) -> dict[str, Column]:
    """One bigint column per pattern-table entry, each searching the whole text
    on its own; no match (or a NULL text) gives the entry's default."""
    src = F.col(texts) if isinstance(texts, str) else texts
    out = {}
    for name, (pattern, default) in patterns.items():
        value = F.regexp_extract(src, pattern, 1).try_cast("bigint")
        out[name] = value if default is None else F.coalesce(value, F.lit(default).cast("bigint"))
    return out


def listing_columns(grouped: bool = False, patterns: Mapping[str, tuple[str, int | None]] | None = None) -> list[Column]:
    """The eight typed listing columns, in order, computed from the five texts,
    then one column for each further entry of the caller's ``patterns``.

    ``grouped`` reads thousands groups and centavos in price, fee and area."""
    feats = extract_fields("features_text", {**FEATURE_PATTERNS, **(patterns or {})})
    if grouped:
        feats["area"] = text.parse_area("features_text", grouped=True)
    return [
        text.parse_money("price_text", grouped).alias("price"),
        text.parse_money("expenses_text", grouped).alias("condominium"),
        text.strip_text("address_text").alias("address"),
        text.strip_text("location_text").alias("neighborhood"),
        feats["area"].alias("area"),
        feats["bedrooms"].alias("bedrooms"),
        feats["bathrooms"].alias("bathrooms"),
        feats["garage"].alias("garage"),
        *[feats[name].alias(name) for name in extra_columns(patterns)],
    ]


def extra_columns(patterns: Mapping[str, tuple[str, int | None]] | None) -> list[str]:
    """The names a pattern table adds to the listing columns."""
    return [name for name in patterns or {} if name not in FEATURE_PATTERNS]


def reject_reason(price: Column | str = "price") -> Column:
    """The first failure of a card, or NULL for a valid one."""
    price = F.col(price) if isinstance(price, str) else price
    return (F.when(F.col("price_text").isNull(), REJECT_REASONS[0])
             .when(F.col("expenses_text").isNull(), REJECT_REASONS[1])
             .when(F.col("address_text").isNull(), REJECT_REASONS[2])
             .when(F.col("location_text").isNull(), REJECT_REASONS[3])
             .when(F.col("features_text").isNull(), REJECT_REASONS[4])
             .when(price.isNull(), REJECT_REASONS[5]))


def classify(cards: DataFrame, key: list[str], grouped: bool = False,
             patterns: Mapping[str, tuple[str, int | None]] | None = None) -> DataFrame:
    """``key`` columns, the listing columns, ``reason`` and the five texts."""
    return (cards.select(*key, *schemas.CARD_TEXT_FIELDS, *listing_columns(grouped, patterns))
                 .select(*key, *schemas.LISTING_COLUMNS, *extra_columns(patterns), reject_reason().alias("reason"),
                         *schemas.CARD_TEXT_FIELDS))


def listing_record(cards: DataFrame, key: list[str], grouped: bool = False) -> DataFrame:
    """Key plus the eight listing columns of every card, valid or not."""
    return cards.select(*key, *listing_columns(grouped))


def valid_listings(classified: DataFrame, key: list[str], extra: Sequence[str] = ()) -> DataFrame:
    """Cards with all five elements and a readable price, as typed listings;
    ``extra`` names further columns to keep."""
    return classified.where(F.col("reason").isNull()).select(*key, *schemas.LISTING_COLUMNS, *extra)


def rejected_cards(classified: DataFrame, key: list[str]) -> DataFrame:
    """Cards that cannot become listings, with their first reason and texts."""
    return classified.where(F.col("reason").isNotNull()).select(*key, "reason", *schemas.CARD_TEXT_FIELDS)
