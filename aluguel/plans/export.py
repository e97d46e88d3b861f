"""The local export: one search's listings of one day as CSV and Parquet files.

The legacy local export wrote a headed CSV without an index column and a
Parquet copy of the same rows.  Here the rows come from the extract, limited
to one search and day (a bounded set, so the CSV is written as one file).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aluguel import schemas, session
from aluguel.plans import extract
from aluguel.sources import storage

EXPORT_SCHEMA = T.StructType([
    T.StructField("page_no", T.IntegerType()), T.StructField("card_pos", T.IntegerType()),
    *schemas.LISTING_FIELDS.fields,
])


def local_extract_export(spark: SparkSession, result_pages: DataFrame, sites: DataFrame,
                         search_url: str, day: dt.date, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/csv`` and ``<out_dir>/parquet`` and return the CSV read back.

    A search without valid cards gives files that hold only the header or the
    schema."""
    rows = extract.search_listings(result_pages, sites, search_url, day).select("page_id", *extract.EXPORT_COLUMNS)
    made: list[str] = []
    # One search and day: the rows are staged once and written twice.
    staged = session.stage(rows, "export", made)
    # page_id keeps the cards of two fetches of one page apart; it is not exported.
    rows = staged.coalesce(1).sortWithinPartitions("page_no", "card_pos", "page_id").select(*extract.EXPORT_COLUMNS)
    storage.write_csv(rows, f"{out_dir}/csv")
    rows.write.mode("overwrite").parquet(f"{out_dir}/parquet")
    session.remove_staged(spark, made)
    return storage.read_csv(spark, f"{out_dir}/csv", EXPORT_SCHEMA)


def read_parquet_copy(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{out_dir}/parquet")
