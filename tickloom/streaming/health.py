"""Exact daily health metrics for the bar feed."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.folders import scratch_tables
from tickloom.functions.calendar import to_utc_date
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.schemas import PRICE_BARS, TableSpec
from tickloom.sinks.store import Store
from tickloom.sources.bars import parse_deliveries
from tickloom.streaming.ledger import first_seen

# A bar that is fetched more than this many days after its date counts as a backfill.
BACKFILL_DAYS = 7

HEALTH_METRICS = ["n_rows", "n_deliveries", "n_symbols", "n_undated", "n_backfilled"]

_FETCH_DATE_COLUMN = {"fetch_date": "date"}
FEED_DELIVERIES = TableSpec(
    "feed_deliveries", {"batch_id": "string", **_FETCH_DATE_COLUMN, "bar_id": "bigint"}
)
FEED_SYMBOLS = TableSpec(
    "feed_symbols", {"batch_id": "string", **_FETCH_DATE_COLUMN, "symbol": "string"}
)
FEED_HEALTH = TableSpec(
    "feed_health",
    _FETCH_DATE_COLUMN | dict.fromkeys(HEALTH_METRICS, "bigint"),
    key=tuple(_FETCH_DATE_COLUMN),
)


class HealthStream:
    """Counts rows, deliveries, symbols, undated rows and backfills per UTC fetch date.

    Two ledgers deduplicate deliveries and (fetch_date, symbol) pairs across batches. Each batch
    increments the totals for its own fetch dates, so earlier data is never recounted.
    """

    source = PRICE_BARS

    def __init__(self, store: Store) -> None:
        self.deliveries = store.create(FEED_DELIVERIES)
        self.symbols = store.create(FEED_SYMBOLS)
        self.health = store.create(FEED_HEALTH)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        if self.health.was_loaded_by(batch_id):
            return
        parsed = with_columns(
            parse_deliveries(batch), fetch_date=to_utc_date("fetched_at")
        )
        row_counts = aggregate(
            parsed, ["fetch_date", "bar_id", "symbol", "date"], n_rows="count(*)"
        )
        with scratch_tables() as materialize:
            deliveries = materialize(row_counts)
            fetch_dates = [
                day for (day,) in deliveries.select("fetch_date").distinct().collect()
            ]
            date_filter = col("fetch_date").isin(fetch_dates)
            symbols = deliveries.select("fetch_date", "symbol").distinct()
            deduplicate = partial(
                first_seen, batch_id=batch_id, stored=materialize, scope=date_filter
            )
            partial_counts = [
                self.result().filter(date_filter),
                deliveries.select("fetch_date", "n_rows"),
                with_columns(deduplicate(symbols, self.symbols), n_symbols="1"),
                deduplicate(deliveries, self.deliveries).selectExpr(
                    "fetch_date",
                    "1 AS n_deliveries",
                    "int(date IS NULL) AS n_undated",
                    f"int(datediff(fetch_date, date) > {BACKFILL_DAYS}) AS n_backfilled",
                ),
            ]
            combined = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
            )
            aggregations = {
                metric: f"coalesce(sum({metric}), 0)" for metric in HEALTH_METRICS
            }
            updated_totals = aggregate(combined, FEED_HEALTH.key, **aggregations)
            self.health.upsert(updated_totals, FEED_HEALTH.key, batch_id)

    def result(self) -> DataFrame:
        return self.health.read()
