"""Text exports come in files that one task can read."""

import os

from basketflow.sources import sinks


def test_text_export_is_cut_into_files(spark, tmp_path):
    rows = spark.range(25).selectExpr("id", "'two\nlines' as text").coalesce(1)
    sinks.write_csv(rows, str(tmp_path / "out"), file_rows=10)
    assert sum(n.endswith(".csv") for n in os.listdir(tmp_path / "out")) == 3
    read = sinks.read_csv(spark, str(tmp_path / "out"), "id bigint, text string")
    assert sorted(map(tuple, read.collect())) == [(i, "two\nlines") for i in range(25)]
