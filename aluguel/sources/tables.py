"""Readers for the stored input tables, always with declared schemas.

A table named ``t`` lives at ``<root>/t.parquet`` (a Parquet file or a folder
of Parquet files).  Declaring the schema means no footer-based inference, so a
column can never change type from one file or day to the next, and Catalyst
still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


def result_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_pages")


def sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites")


def searches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "searches")


def card_texts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_texts")


def search_titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_titles")


def raw_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_snapshots")


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_files")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table exactly as stored: its own column names, order and types.

    This is the one reader that trusts the file footer, as the processing step
    of the legacy daily pipeline did; nothing is trimmed, cast or filtered."""
    return spark.read.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``name`` as a stream of its files, with the declared schema.

    New files dropped into a table folder are picked up as they arrive.  A
    table stored as a single file is streamed through a one-file glob, since
    the file source watches folders."""
    path = table_path(root, name)
    if not is_directory(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_page_files(spark: SparkSession, root: str, sites: DataFrame) -> DataFrame:
    """Stored result pages kept as HTML files, shaped like ``result_pages``.

    Layout: ``<root>/<website>/<YYYY-MM-DD>/<page file name>``, where the file
    name is the last segment of the fetched URL (``...-pagina-3.html``).  Each
    file becomes one row: url is the site's base URL plus the file name (the
    page key then comes from the URL), the status is 200, fetch and store
    times are the file's modification time, and page_id is a hash of the
    file path.  Files are read whole (``wholetext``) and packed several to a
    task by Spark's file splitting."""
    files = (spark.read.option("wholetext", "true").text(f"{root.rstrip('/')}/*/*/*.html")
             .select(F.col("value").alias("html"), F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_modification_time").alias("_mtime")))
    parts = F.split(F.col("_path"), "/")
    base = sites.select("website", "base_url")
    base = F.broadcast(base) if base.limit(10_001).count() <= 10_000 else base
    pages = (files.select(F.element_at(parts, -3).alias("website"),
                          F.try_to_date(F.element_at(parts, -2), "yyyy-MM-dd").alias("snapshot_date"),
                          F.element_at(parts, -1).alias("_name"), "_path", "_mtime", "html")
                  .join(base, "website", "left"))
    url = F.concat(F.regexp_replace(F.col("base_url"), "/+$", ""), F.lit("/"), F.col("_name"))
    return pages.select(
        F.xxhash64("_path").alias("page_id"), "website", "snapshot_date",
        F.lit(None).cast("string").alias("search_url"), F.lit(None).cast("int").alias("page_no"),
        url.alias("url"), F.lit(200).alias("http_status"),
        F.col("_mtime").alias("fetched_at"), F.col("_mtime").alias("stored_at"), "html")
