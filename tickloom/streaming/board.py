"""A live board with each symbol's latest open price and short-horizon indicators."""

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features.indicators import MOVING_AVERAGE, RSI, TREND
from tickloom.features.prices import FeatureSet, compute_feature_columns
from tickloom.folders import temporary
from tickloom.operators.latest import get_latest_rows, top_n_per_group
from tickloom.schemas import BARS, PRICE_BARS, TableSpec
from tickloom.sinks.store import Store
from tickloom.sources.bars import (
    DELIVERY_ORDER,
    SYMBOL_KEY,
    get_deliveries_in_range,
    newest_deliveries,
)
from tickloom.sources.symbols import semi_join_symbols

BOARD_FEATURES = FeatureSet([MOVING_AVERAGE, TREND, RSI], [20])

# Trend and RSI need a lookback of one bar more than their horizon.
REQUIRED_BARS = max(BOARD_FEATURES.horizons) + 1

RECENT_BARS = TableSpec(
    "recent_bars",
    {
        column: BARS.columns[column]
        for column in (*BARS.key, "open_price", *DELIVERY_ORDER)
    },
    key=BARS.key,
)
BOARD = TableSpec(
    "board",
    {"symbol": "string", "date": "date", "open_price": "double"}
    | dict.fromkeys(BOARD_FEATURES.series, "double"),
    key=SYMBOL_KEY,
)


class BoardStream:
    """Maintains each symbol's latest 21 bars and the board computed from them.

    No other state is needed: dates are never removed, so a bar that leaves the 21-bar window can't
    affect the board again, even if it is revised. A batch updates only the symbols it contains.
    """

    source = PRICE_BARS

    def __init__(self, store: Store, dates: RunDates) -> None:
        self._dates = dates
        self.recent = store.create(RECENT_BARS)
        self.board = store.create(BOARD)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        if self.board.was_loaded_by(batch_id):
            return
        deliveries = get_deliveries_in_range(batch, self._dates).select(
            *RECENT_BARS.columns
        )
        existing_bars = semi_join_symbols(
            self.recent.read(), deliveries.select("symbol").distinct()
        )
        bars = newest_deliveries(deliveries.unionByName(existing_bars))
        with temporary(
            top_n_per_group(bars, SYMBOL_KEY, "date DESC", REQUIRED_BARS).drop("place")
        ) as recent_bars:
            self.recent.upsert(recent_bars, SYMBOL_KEY)
            features = compute_feature_columns(
                recent_bars, self._dates, BOARD_FEATURES, carry=["open_price"]
            )
            self.board.upsert(
                get_latest_rows(features, SYMBOL_KEY, ["date"]), SYMBOL_KEY, batch_id
            )

    def result(self) -> DataFrame:
        return self.board.read()
