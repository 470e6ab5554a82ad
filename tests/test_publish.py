"""Written tables of a run."""

from __future__ import annotations

from emporium.sources.publish import write_table


def test_written_tables_are_packed_with_zstd(spark, scratch_dir):
    path = write_table(spark.range(3), scratch_dir, "numbers")
    assert spark.read.parquet(path).count() == 3
    assert all(".zstd." in f for f in spark.read.parquet(path).inputFiles())
