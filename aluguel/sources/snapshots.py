"""Daily listing snapshots in the legacy daily extract's layout.

The legacy daily pipeline wrote one Parquet object per stage, website and day at
``<stage>/<website>/<YYYY-MM-DD>/<website>-<YYYY-MM-DD>.parquet`` and kept the
website and day only in that path.  Its counts were stored as whatever pandas
inferred that day (int64, float64 with NULLs, or an all-NULL column).  These
readers take rows that carry that path in ``source_path`` and give them the
fixed listing schema: website and day become columns, counts become bigint.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aluguel import schemas

# Footers are read inside tasks, which receive this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXTRACTED_STAGE = "outputs_extracted_data"
PROCESSED_STAGE = "outputs_processed_data"


def snapshot_path(website: str, day: dt.date | str, stage: str = EXTRACTED_STAGE) -> str:
    """Relative path of one day's snapshot object in the legacy layout."""
    day = day.isoformat() if isinstance(day, dt.date) else str(day)
    return f"{stage}/{website}/{day}/{website}-{day}.parquet"


def typed_listing_columns() -> list[Column]:
    """The eight listing columns cast to the declared listing types.

    Counts stored as floating values are whole numbers or NULL, so the cast to
    bigint is exact."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LISTING_FIELDS.fields]


def combine_snapshots(raw: DataFrame) -> DataFrame:
    """All snapshot rows in one typed table with website and day as columns.

    Every row is kept (repeats included); text is not touched."""
    parts = F.split(F.col("source_path"), "/")
    return raw.select(
        parts.getItem(1).alias("website"),
        F.try_to_date(parts.getItem(2), "yyyy-MM-dd").alias("snapshot_date"),
        *typed_listing_columns(),
    )


def scan_snapshot(raw: DataFrame, website: str, day: dt.date | str) -> DataFrame:
    """One website's snapshot of one day, typed to the listing schema.

    The filter is an equality on the stored path, so it reaches the Parquet
    scan; a day with no snapshot gives no rows."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (raw.where(F.col("source_path") == snapshot_path(website, day))
               .select(F.lit(website).alias("website"), F.lit(day).alias("snapshot_date"),
                       *typed_listing_columns()))


def unpack_snapshot_files(files: DataFrame) -> DataFrame:
    """Snapshots kept as whole Parquet files in a table (``source_path``,
    ``content``): one row per listing row of any file, shaped like the other
    stored snapshots.

    Each file is read with its own types and each of its columns cast alone, so
    whole, floating and all-NULL counts of different days come out alike.  A
    missing column is NULL; a file without columns, or a NULL one, has no rows."""
    types = {"price": pa.float64(), "condominium": pa.float64(), "address": pa.string(), "neighborhood": pa.string(),
             "area": pa.int64(), "bedrooms": pa.int64(), "bathrooms": pa.int64(), "garage": pa.int64()}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                if not content.is_valid:
                    continue
                for part in pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches():
                    if part.num_columns:
                        columns = [part.column(n).cast(t) if n in part.schema.names else pa.nulls(len(part), t)
                                   for n, t in types.items()]
                        yield pa.record_batch([pa.array([path.as_py()] * len(part), pa.string()), *columns],
                                              names=["source_path", *types])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LISTING_FIELDS.fields)
    return files.select("source_path", "content").mapInArrow(unpack, f"source_path string, {fields}")


def _footer_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each file path, its Parquet schema as 'name:type;...' ('' for no columns)."""
    import pyarrow.fs as pafs
    for batch in batches:
        signatures = []
        for uri in batch["path"]:
            fs, path = pafs.FileSystem.from_uri(uri)
            schema = pq.read_schema(path, filesystem=fs)
            signatures.append(";".join(f"{f.name}:{f.type}" for f in schema))
        yield pd.DataFrame({"path": batch["path"], "signature": signatures})


def _list_files(spark: SparkSession, pattern: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(glob) or []
    uris = [str(st.getPath().toUri().toString()) for st in found if st.isFile()]
    return ["file:///" + u[len("file:"):].lstrip("/") if u.startswith("file:") else u for u in uris]


def read_snapshot_files(spark: SparkSession, root: str, stage: str = EXTRACTED_STAGE) -> DataFrame:
    """Snapshots stored one file per website and day in the legacy layout
    (``<root>/<stage>/<website>/<YYYY-MM-DD>/<website>-<YYYY-MM-DD>.parquet``),
    whatever types each day's writer inferred, as one typed table.

    One Spark pass reads every footer; files are then grouped by their stored
    schema (a handful of variants: int64, float64 or all-NULL counts) and each
    group is read with its own schema and cast to the listing types, so no
    file is read with a schema it does not have.  A file with no columns holds
    no rows."""
    files = _list_files(spark, f"{root.rstrip('/')}/{stage}/*/*/*.parquet")
    out_cols = [f.name for f in schemas.SNAPSHOT_LISTINGS.fields]
    empty = spark.createDataFrame([], schemas.SNAPSHOT_LISTINGS)
    if not files:
        return empty
    paths = spark.createDataFrame([(f,) for f in files], "path string")
    groups: dict[str, list[str]] = {}
    for row in paths.mapInPandas(_footer_schemas, "path string, signature string").collect():
        groups.setdefault(row["signature"], []).append(row["path"])
    parts = []
    for signature, group in sorted(groups.items()):
        if not signature:
            continue
        present = {item.split(":", 1)[0] for item in signature.split(";")}
        df = spark.read.parquet(*group)
        segments = F.split(F.col("_metadata.file_path"), "/")
        typed = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                 for f in schemas.LISTING_FIELDS.fields]
        parts.append(df.select(F.element_at(segments, -3).alias("website"),
                               F.try_to_date(F.element_at(segments, -2), "yyyy-MM-dd").alias("snapshot_date"),
                               *typed))
    result = empty
    for part in parts:
        result = result.unionByName(part)
    return result.select(*out_cols)


# -- DuckDB statements of the same results, over tables registered as views -----

COMBINE_SNAPSHOTS_SQL = """
SELECT split_part(source_path, '/', 2) AS website,
       TRY_CAST(split_part(source_path, '/', 3) AS DATE) AS snapshot_date,
       price, condominium, address, neighborhood,
       CAST(area AS BIGINT) AS area, CAST(bedrooms AS BIGINT) AS bedrooms,
       CAST(bathrooms AS BIGINT) AS bathrooms, CAST(garage AS BIGINT) AS garage
FROM raw_snapshots"""

SCAN_PARQUET_SQL = "SELECT * FROM raw_snapshots"
