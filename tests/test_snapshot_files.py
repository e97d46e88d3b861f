"""Snapshots stored one file per website and day with drifted count types."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from aluguel.sources import snapshots, tables
from test_sql_reference import spark_rows

COUNTS = ("area", "bedrooms", "bathrooms", "garage")


def write_legacy_layout(raw: pa.Table, root: str) -> None:
    """Store each day's rows in its own file, typing counts as a dataframe
    writer infers them: int64 without NULLs, float64 with some, null if all."""
    for path in sorted(set(raw.column("source_path").to_pylist())):
        day = raw.filter(pa.compute.equal(raw.column("source_path"), path)).drop(["source_path"])
        columns = {}
        for name in day.column_names:
            col = day.column(name)
            if name in COUNTS:
                if col.null_count == len(col):
                    col = pa.nulls(len(col))
                elif col.null_count == 0:
                    col = col.cast(pa.int64())
            columns[name] = col
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        pq.write_table(pa.table(columns), f"{root}/{path}")


def test_drifted_files_read_as_one_typed_table(spark, data_dir, tmp_root):
    source = f"{data_dir}/odd/raw_snapshots.parquet"
    write_legacy_layout(pq.read_table(source), tmp_root)
    os.makedirs(f"{tmp_root}/outputs_extracted_data/larcerto/2026-12-31")
    pq.write_table(pa.table({}), f"{tmp_root}/outputs_extracted_data/larcerto/2026-12-31/larcerto-2026-12-31.parquet")
    got = snapshots.read_snapshot_files(spark, tmp_root)
    expected = snapshots.combine_snapshots(tables.raw_snapshots(spark, f"{data_dir}/odd"))
    assert got.schema == expected.schema
    assert spark_rows(got) == spark_rows(expected)


def test_no_files_gives_an_empty_typed_table(spark, tmp_root):
    assert snapshots.read_snapshot_files(spark, tmp_root).count() == 0
