"""Test that the key audit shuffles one row per series and year but checks uniqueness per date."""

from tests.shuffles import counting_shuffles
from tickloom.operators.keys import KeyAudit, audit_keys


def test_key_audit_shuffles_one_row_per_series_and_year(spark):
    date_expr = "DATE '1968-01-01' + int(id % 1461) AS date"
    keys_df = spark.range(0, 2922, 1, 2).selectExpr(date_expr, "id div 1461 AS id")
    with counting_shuffles(spark) as row_counts:
        assert audit_keys(keys_df, ["id", "date"]) == KeyAudit(2922, 0, 0)
    assert max(row_counts) == 2 * 4
    assert audit_keys(keys_df.union(keys_df), ["id", "date"]) == KeyAudit(5844, 0, 2922)
