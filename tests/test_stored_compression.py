"""How stored tables are packed."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from dealbook.sources.store import write_table


def test_stored_tables_are_packed_with_zstd(spark, tmp_path):
    path = str(tmp_path / "table")
    assert write_table(spark.range(100), path).count() == 100
    packed = {pq.ParquetFile(f).metadata.row_group(0).column(0).compression
              for f in glob.glob(f"{path}/*.parquet") if pq.ParquetFile(f).metadata.num_rows}
    assert packed == {"ZSTD"}
