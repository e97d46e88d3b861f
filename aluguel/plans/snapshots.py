"""Jobs over stored daily snapshots: promote, rewrite, export.

``promote_snapshot`` is the processing step of the legacy daily pipeline: it
copies one website's raw snapshot of one day, unchanged, to the processed
stage.  The others write snapshot rows to a partitioned table or a CSV
export and read the result back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import schemas
from aluguel.sources import snapshots, storage


class MissingSnapshot(RuntimeError):
    """The requested raw snapshot does not exist; nothing was written."""


def promote_snapshot(spark: SparkSession, raw: DataFrame, website: str, day: dt.date,
                     processed_root: str) -> DataFrame:
    """Copy the raw snapshot of (website, day) to ``processed_root`` and return it.

    Rows are kept as they are (repeats included) with the declared listing
    types.  Fails before writing when the day has no snapshot; running twice
    leaves the same processed partition."""
    rows = snapshots.scan_snapshot(raw, website, day).select(*schemas.LISTING_COLUMNS)
    if rows.isEmpty():
        raise MissingSnapshot(f"no raw snapshot for {website} on {day}")
    storage.overwrite_partition(rows, processed_root, website, day)
    return spark.read.schema(schemas.LISTING_FIELDS).parquet(storage.partition_dir(processed_root, website, day))


def write_snapshots(spark: SparkSession, listings: DataFrame, root: str) -> DataFrame:
    """Write dated listings partitioned by website and day (replacing only the
    partitions present) and return the whole table read back."""
    storage.write_partitioned(listings.select(*[f.name for f in schemas.SNAPSHOT_LISTINGS.fields]), root,
                              cluster_by=("neighborhood", "address"))
    return storage.read_partitioned(spark, root, schemas.SNAPSHOT_LISTINGS).select(
        *[f.name for f in schemas.SNAPSHOT_LISTINGS.fields])


def overwrite_snapshot(spark: SparkSession, replacement: DataFrame, root: str, website: str,
                       day: dt.date) -> DataFrame:
    """Replace the (website, day) partition of ``root`` with ``replacement``
    (possibly empty) and return the whole table read back."""
    storage.overwrite_partition(replacement.select(*schemas.LISTING_COLUMNS), root, website, day)
    return storage.read_partitioned(spark, root, schemas.SNAPSHOT_LISTINGS).select(
        *[f.name for f in schemas.SNAPSHOT_LISTINGS.fields])


def export_csv(spark: SparkSession, listings: DataFrame, path: str) -> DataFrame:
    """Write dated listings as headed CSV and return them read back."""
    cols = [f.name for f in schemas.SNAPSHOT_LISTINGS.fields]
    storage.write_csv(listings.select(*cols), path)
    return storage.read_csv(spark, path, schemas.SNAPSHOT_LISTINGS)


def day_replacement(combined: DataFrame, website: str, day: dt.date) -> DataFrame:
    """The distinct snapshot rows of one website and day."""
    return (combined.where((F.col("website") == website) & (F.col("snapshot_date") == F.lit(day)))
                    .select(*schemas.LISTING_COLUMNS).distinct())
