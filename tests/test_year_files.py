"""Tests that year-partitioned files store a repeated value once, even when repeats are far apart."""

from tickloom.folders import Folder
from tickloom.sinks.layouts import write_by_year


def test_distant_repeated_values_are_stored_once(spark, tmp_path):
    value_expr = "xxhash64(id % 60000) / 7D AS value"
    sizes = []
    for n_rows in (60_000, 120_000):
        df = spark.range(0, n_rows, 1, 1).selectExpr(
            "DATE '2024-01-02' AS date", value_expr
        )
        write_by_year(df, folder := Folder(spark, str(tmp_path / str(n_rows))))
        sizes.append(folder.size())
    assert sizes[1] < 1.6 * sizes[0]
