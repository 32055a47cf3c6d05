"""Incrementally maintain a cleaned bar table from the landing folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.folders import COMPACT_CODEC, scratch_tables
from tickloom.functions.calendar import parse_date_prefix
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.plans.incremental import get_merge_candidates
from tickloom.schemas import BAR_VALUES, BARS, PRICE_BARS, TableSpec
from tickloom.sinks.store import Store
from tickloom.sources.bars import (
    DELIVERY_ORDER,
    YEAR_AND_KEY,
    partition_by_year_and_symbol,
    get_deliveries_in_range,
    reduce_skewed_symbols,
)
from tickloom.streaming.ledger import first_seen

COUNTED_BARS = TableSpec(
    "counted_bars", {**BARS.columns, "n_deliveries": "bigint"}, BARS.key
)
DELIVERY_LEDGER = TableSpec(
    "delivery_ledger", {"batch_id": "string", "bar_id": "bigint"}
)
UNDATED_BARS = TableSpec("undated_bars", PRICE_BARS.columns, key=("bar_id",))


class BarStream:
    """Upserts each batch into ``counted_bars``, counting every delivery once.

    A ledger records the first batch containing each bar_id, so later duplicates are ignored. Rows
    without a valid date are quarantined in ``undated_bars``.
    """

    source = PRICE_BARS

    def __init__(self, store: Store, dates: RunDates) -> None:
        self._dates = dates
        self.quarantine = store.create(UNDATED_BARS)
        self.ledger = store.create(DELIVERY_LEDGER)
        self.bars = store.create(COUNTED_BARS)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        if self.bars.was_loaded_by(batch_id):
            return
        undated = batch.filter(f"{parse_date_prefix('bar_time')} IS NULL")
        self.quarantine.upsert(undated.distinct(), UNDATED_BARS.key, batch_id)
        deliveries = get_deliveries_in_range(batch, self._dates)
        with scratch_tables(COMPACT_CODEC) as materialize:
            new_deliveries = first_seen(deliveries, self.ledger, batch_id, materialize)
            incoming_bars = reduce_skewed_symbols(
                with_columns(new_deliveries, n_deliveries="1L"), _deduplicate_with_count
            )
            # The flag stops distinct() from treating an existing bar as a duplicate of a new one.
            existing_bars = with_columns(
                get_merge_candidates(self.bars, deliveries), is_held="true"
            )
            combined = partition_by_year_and_symbol(
                with_columns(incoming_bars, is_held="false").unionByName(existing_bars)
            )
            merged = _deduplicate_with_count(
                combined, YEAR_AND_KEY
            ).sortWithinPartitions(*YEAR_AND_KEY)
            self.bars.upsert(merged.drop("year"), BARS.key, batch_id)

    def result(self) -> DataFrame:
        return self.bars.read().drop("fetched_at")


def _deduplicate_with_count(
    deliveries: DataFrame, key: Sequence[str] = BARS.key
) -> DataFrame:
    latest_sql = f"max(struct({', '.join([*DELIVERY_ORDER, *BAR_VALUES])}))"
    merged = aggregate(
        deliveries.distinct(), key, newest=latest_sql, n_deliveries="sum(n_deliveries)"
    )
    return merged.select(*key, "newest.*", "n_deliveries")
