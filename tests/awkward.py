"""Small input tables covering the data quality issues and edge cases that the jobs must handle.

All data is synthetic, including the deliberately malformed dates and responses.
"""

import json
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np

from tests.builders import (
    make_bar,
    make_price_history,
    make_market,
    make_monthly_payload,
    make_random_walk,
    make_release,
    make_response,
    make_stock,
    make_weekdays,
    write_tables,
)

EDGE_CASE_SYMBOLS = [
    "",
    " pad ",
    "long",
    'a,"b"\\',
    "two\nlines\r",
    "指数",
    "￮",
    "😀",
    "x|y",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2021-02-30",
    "2019-4-3",
    " 2019-04-03",
    "2019-04-3T00:00",
]


def write(output_dir: Path) -> str:
    symbols = [
        "LONG",
        "TWIN",
        "HOLES",
        "FLAT",
        "SIGNS",
        "EARLY",
        "SINGLE",
        "ABSENT",
        *EDGE_CASE_SYMBOLS,
    ]
    stocks = [
        make_stock(100 + i, symbol, [1, 1, 1, 2, 9][i % 5])
        for i, symbol in enumerate(symbols)
    ]
    stocks += [
        make_stock(1, None),
        make_stock(50, "LONG", 2),
        make_stock(51, "LONG"),
        make_stock(52, "TWIN", None),
    ]
    kinds = {"FEDFUNDS": "interest", "CPIAUCNS": "inflation", "UNRATE": "unemployment"}
    kinds |= {
        "a/b c+%20é": "inflation",
        "": "interest",
        "ENDED": "interest",
        "CASE": "Interest",
    }
    kinds |= {"PAGE": "unemployment", "SILENT": "unemployment", "EMPTY": None}
    return write_tables(
        output_dir,
        price_bars=_make_bars(),
        stocks=stocks,
        # EARLY and LATE share ID 105, but their dates do not overlap.
        markets=[
            make_market(1, "^OMNIA"),
            make_market(2, None),
            make_market(105, "LATE"),
            make_market(4, "FLAT"),
        ],
        sectors=[{"sector_id": 1, "description": 'Tools, "heavy"'}, {"sector_id": 2}],
        attribute_codes=[
            {"attribute_id": i, "attribute_name": f"code {i}"} for i in range(1, 13)
        ],
        macro_payloads=_make_responses(),
        macro_releases=_make_releases(),
        symbol_exchanges=[
            {"symbol": symbol, "exchange_id": exchange_id}
            for symbol, exchange_id in [
                ("LATE", 1),
                ("EARLY", 2),
                ("late", 3),
                ("LONG", None),
            ]
        ],
        exchange_holidays=_make_holidays(),
        macro_series=[
            {
                "series_id": series_id,
                "indicator_kind": kind,
                "area": None if i == 5 else "Land",
            }
            for i, (series_id, kind) in enumerate(kinds.items())
        ],
    )


def _make_bars() -> list[dict]:
    rng = np.random.default_rng(1)

    def make_ohlcv_bars(
        symbol: str, prices: np.ndarray, start_date: str, null_rate: float = 0
    ) -> list[dict]:
        columns = {
            "open_price": prices.round(2),
            "high_price": (prices * rng.uniform(0.998, 1.02, len(prices))).round(2),
            "low_price": (prices * rng.uniform(0.98, 1.002, len(prices))).round(2),
            "close_price": (prices * rng.uniform(0.99, 1.01, len(prices))).round(2),
            "volume": rng.integers(0, 10**10, len(prices)),
        }
        columns_with_nulls = {
            name: [
                None if rng.random() < null_rate else value for value in values.tolist()
            ]
            for name, values in columns.items()
        }
        return make_price_history(symbol, prices, start_date, **columns_with_nulls)

    index_prices = make_random_walk(2, 1100)
    rows = make_ohlcv_bars("^OMNIA", index_prices, "2021-04-19")
    rows += make_ohlcv_bars(
        "LONG", index_prices * make_random_walk(3, 1100) / 50, "2021-04-19"
    )
    rows += make_ohlcv_bars(
        "TWIN", index_prices[:300] * make_random_walk(4, 300, 0.01) / 50, "2021-04-19"
    )
    rows += make_ohlcv_bars(
        "HOLES", make_random_walk(5, 330), "2024-04-01", null_rate=0.08
    )
    rows += make_ohlcv_bars("EARLY", make_random_walk(6, 300), "2004-11-01")
    rows += make_ohlcv_bars("LATE", make_random_walk(7, 80), "2025-02-03")
    for seed, symbol in enumerate(EDGE_CASE_SYMBOLS):
        rows += make_price_history(
            symbol, make_random_walk(seed // 3, 70).round(2), "2025-01-06"
        )
    rows += make_price_history(
        "FLAT", [10.0] * 70, "2025-03-03", open_price=[10.0] * 69 + [11.0]
    )
    edge_case_prices = [
        None,
        nan,
        0.0,
        0.0,
        4.0,
        -4.0,
        inf,
        -inf,
        2.0,
        0.0,
        -3.0,
        1e15,
        1.0,
        2.0,
        4.0,
        3.0,
    ]
    rows += make_price_history(
        "SIGNS", edge_case_prices * 2, volume=[2**63 - 1, -5, None, 0, 7, 7, 7, 7] * 4
    )
    rows += [
        make_bar("SINGLE", "2025-06-27T23:00:00-11:00", 5.0),
        make_bar("SINGLE", "2025-06-28", 6.0),
    ]
    rows += [
        make_bar("EARLY", day, 30.0 + i)
        for i, day in enumerate(make_weekdays("2001-06-25", 8))
    ]
    rows += [
        make_bar("UNLISTED", "2024-01-04T00:00:00+09:00", 1.0),
        make_bar("UNLISTED", "1500-03-01", 1.0),
    ]
    rows += [
        make_bar(symbol, bar_time, 1.0)
        for bar_time in INVALID_TIMESTAMPS
        for symbol in ("LONG", "UNDATED")
    ]

    # Revisions: within one fetch, reverting to older values, with nulls, unchanged, and late-arriving.
    for fetched, price in [(10, 51.0), (10, 52.0), (30, 51.0), (31, 51.0), (56, None)]:
        rows.append(make_bar("LONG", "2025-06-02 00:00:00-04:00", price, fetched))
    rows += [
        make_bar("LATE", "2025-01-06", 40.0, 57),
        make_bar("FLAT", "2025-03-03", 10.0, 58),
    ]
    # A two-for-one stock split whose restated history is missing one bar.
    unadjusted_prices = make_random_walk(8, 30)
    adjusted_bars = make_price_history("SPLIT", unadjusted_prices / 2, fetched=20)
    rows += (
        make_price_history("SPLIT", unadjusted_prices)
        + adjusted_bars[:9]
        + adjusted_bars[10:]
    )
    rows += rows[::37]
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_responses() -> list[dict]:
    def make_values(seed: int, n_months: int) -> list:
        return make_random_walk(seed, n_months).round(1).tolist()

    rates = make_values(11, 330)
    rates[296], rates[310] = None, ""
    reversed_observations = json.loads(
        make_monthly_payload(make_values(13, 330), "1999-01")
    )["observations"][::-1]
    values_with_zeros = (
        [0, 0, 5, None] + make_values(14, 8) + [0, 3, 4, 5] + make_values(15, 70)
    )
    rows = [
        make_response(
            "FEDFUNDS", make_monthly_payload(make_values(10, 300), "1999-01"), 0
        ),
        make_response(
            "FEDFUNDS", make_monthly_payload(make_values(11, 320), "1999-01"), 40
        ),
        make_response("FEDFUNDS", make_monthly_payload(rates, "1999-01"), 40),
        make_response(
            "FEDFUNDS", make_monthly_payload(["1.5", ".", "1,5"], "1999-01"), 50
        ),
        make_response(
            "CPIAUCNS",
            make_monthly_payload(
                make_values(12, 290) + [0] + make_values(12, 39), "1999-01"
            ),
        ),
        make_response("CPIAUCNS", make_monthly_payload(make_values(12, 20))[:-9], 45),
        make_response(
            "UNRATE",
            json.dumps({"n": 1, "observations": reversed_observations}, indent=1),
        ),
        make_response("UNRATE", None, 52),
        make_response("a/b c+%20é", make_monthly_payload(values_with_zeros, "2003-01")),
        make_response("", make_monthly_payload(make_values(16, 70), "2000-01", step=3)),
        make_response(
            "ENDED", make_monthly_payload([*make_values(17, 60), None], "1990-01")
        ),
        make_response("CASE", make_monthly_payload([1, 2])),
        make_response("EMPTY", '{"observations": []}'),
        make_response("PAGE", "<html>\n</html>"),
        make_response("TWICE", make_monthly_payload([1, 2, 3], step=0)),
        make_response(
            "TWICE", '{"observations": [7, {"date": "2000-01-01", "value": 4}, {}]}', 1
        ),
    ]
    return rows + rows[::4]


def _make_releases() -> list[dict]:
    """Build releases that are late, early, published twice on one day, undated or revised to null."""
    rng, rows = np.random.default_rng(2), []
    for series_id in ("FEDFUNDS", "CPIAUCNS", "UNRATE", "unrate"):
        for month in range(20 if series_id == "UNRATE" else 70):
            observation_date = date(2020 + month // 12, month % 12 + 1, 1)
            for lag_days in rng.choice([-20, 35, 35, 40, 100, 400], 2).tolist():
                value = rng.choice(
                    [None, nan, inf, 0.0, *rng.uniform(1, 9, 12).tolist()]
                )
                rows.append(
                    make_release(
                        series_id,
                        observation_date,
                        observation_date + timedelta(lag_days),
                        value,
                    )
                )
    rows += [
        make_release("UNRATE", date(2021, m, 1), date(2024, 5, 4), None)
        for m in range(1, 9)
    ]
    rows.append(make_release("FEDFUNDS", None, date(2022, 2, 2), 1.0))
    rows.append(make_release("UNRATE", date(2022, 2, 1), None, 1.0))
    return rows + rows[::9]


def _make_holidays() -> list[dict]:
    entries = [(1, 6), (1, 9), (1, 9), (1, 11), (2, None), (None, 8)]
    return [
        {
            "holiday_id": i,
            "exchange_id": exchange_id,
            "holiday_date": day and date(2025, 1, day),
        }
        for i, (exchange_id, day) in enumerate(entries)
    ]
