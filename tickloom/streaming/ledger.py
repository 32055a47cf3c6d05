"""Exact deduplication across batches, regardless of how late a duplicate arrives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickloom.folders import Materializer
from tickloom.operators.bloom import bloom_filter
from tickloom.operators.joins import filter_to_range_of
from tickloom.sinks.store import Table


def first_seen(
    rows: DataFrame,
    ledger: Table,
    batch_id: str,
    stored: Materializer,
    scope: Column | None = None,
) -> DataFrame:
    """Return the ``rows`` not seen in any other batch, and append their keys to the ledger.

    The ledger holds batch_id followed by the key columns. Only entries matching ``scope`` are read,
    by default those within the batch's range of the last key column. After a crash, the ledger may
    already contain this batch's own entries; their rows are treated as new again on retry.

    Only the keys are shuffled, plus the few full rows a Bloom filter flags as possible duplicates.
    """
    entries = ledger.read()
    key_columns = entries.columns[1:]
    scoped_entries = (
        filter_to_range_of(entries, rows, key_columns[-1])
        if scope is None
        else entries.filter(scope)
    )
    prior_entries = scoped_entries.filter(col("batch_id") != batch_id)
    joined_keys = stored(
        rows.select(*key_columns).distinct().join(prior_entries, key_columns, "left")
    )
    new_keys = joined_keys.filter("batch_id IS NULL")
    duplicate_keys = joined_keys.filter("batch_id IS NOT NULL")
    ledger.append(
        new_keys.select(lit(batch_id).alias("batch_id"), *key_columns), batch_id
    )
    is_possible_duplicate = bloom_filter(duplicate_keys, ", ".join(key_columns))
    false_positives = rows.filter(is_possible_duplicate).join(
        duplicate_keys, key_columns, "left_anti"
    )
    return rows.filter(~is_possible_duplicate).unionByName(false_positives)
