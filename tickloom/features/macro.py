"""Levels and changes of interest, inflation and unemployment series.

Lags are measured in rows, not months, so a missing month shifts the comparison period.
``tickloom.quality.macro`` reports where this happens.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import with_columns, ordered_window
from tickloom.functions.numbers import divide, nan_to_null
from tickloom.operators.latest import get_latest_rows
from tickloom.operators.reshape import explode_records
from tickloom.sources.responses import (
    SERIES_KEY,
    decode_responses,
    get_latest_valid_responses,
    extract_observations,
)

HORIZONS = (1, 3, 12, 48)
INFLATION_ROWS = 12

# Level and change attribute codes for each indicator kind.
LEVEL_ATTRIBUTES = {"interest": 14, "inflation": 15, "unemployment": 16}
CHANGE_ATTRIBUTES = {"interest": 17, "inflation": 18, "unemployment": 19}

# The national series published by the nightly run, mapped to their indicator kinds.
NATIONAL_SERIES = {
    "FEDFUNDS": "interest",
    "CPIAUCNS": "inflation",
    "UNRATE": "unemployment",
}
NATIONAL_PRICE_INDEX = "CPIAUCNS"

# Maps the column name of each of the 15 macro features to its (attribute code, horizon).
FEATURES = {kind: (code, 0) for kind, code in LEVEL_ATTRIBUTES.items()} | {
    f"{kind}_change_{horizon}": (code, horizon)
    for kind, code in CHANGE_ATTRIBUTES.items()
    for horizon in HORIZONS
}


def feature_value_expr(feature_name: str) -> str:
    """Return SQL that yields a macro fact's value if it matches the given feature, else null."""
    attribute_id, horizon = FEATURES[feature_name]
    return f"CASE WHEN attribute_id = {attribute_id} AND horizon = {horizon} THEN value END"


def get_known_series(catalogue: DataFrame) -> DataFrame:
    """Return series_id and level attribute_id for catalogued series with a known indicator kind."""
    attribute_id_expr = _lookup_expr("indicator_kind", LEVEL_ATTRIBUTES)
    return catalogue.selectExpr(
        "series_id", f"{attribute_id_expr} AS attribute_id"
    ).dropna()


def compute_catalogue_levels(
    observations: DataFrame, catalogue: DataFrame
) -> DataFrame:
    return compute_levels(observations.join(get_known_series(catalogue), "series_id"))


def compute_levels(observations: DataFrame) -> DataFrame:
    """Compute levels (series_id, date, attribute_id, value) from observations with an attribute_id.

    Rates pass through unchanged, including nulls. A price index is converted to the ratio to its
    value twelve rows earlier (e.g. 1.03), and rows where that ratio is undefined are dropped.
    """
    is_price_index = f"attribute_id = {LEVEL_ATTRIBUTES['inflation']}"
    lagged_df = with_columns(
        observations, base=f"lag(value, {INFLATION_ROWS}) {ordered_window(SERIES_KEY)}"
    )
    level_expr = f"if({is_price_index}, {divide('value', 'base')}, value) AS value"
    levels = lagged_df.selectExpr("series_id", "date", "attribute_id", level_expr)
    return levels.filter(f"value IS NOT NULL OR NOT {is_price_index}")


def compute_levels_and_changes(
    series_levels: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the levels at horizon 0 and their non-null lagged differences at each horizon."""
    change_codes = {
        LEVEL_ATTRIBUTES[kind]: code for kind, code in CHANGE_ATTRIBUTES.items()
    }
    change_code_expr = _lookup_expr("attribute_id", change_codes)
    lag_exprs = {
        f"earlier_{h}": f"lag(value, {h}) {ordered_window(SERIES_KEY)}"
        for h in horizons
    }
    records = [{"attribute_id": "attribute_id", "horizon": "0", "value": "value"}] + [
        {
            "attribute_id": change_code_expr,
            "horizon": str(h),
            "value": nan_to_null(f"value - {column}"),
        }
        for h, column in zip(horizons, lag_exprs)
    ]
    facts = explode_records(
        with_columns(series_levels, **lag_exprs), ["series_id", "date"], records
    )
    return facts.filter("value IS NOT NULL OR horizon = 0")


def apply_retention_with_carry_forward(facts: DataFrame, dates: RunDates) -> DataFrame:
    """Keep facts on or after the cutoff, plus one carry-forward row per series and attribute.

    The carry-forward row lets an as-of lookup on the cutoff date find a value. It is the latest row
    on or before the cutoff for the attribute's longest horizon; use ``get_latest_facts_at_cutoff``
    to get one for every horizon.
    """
    cutoff = date_literal(dates.cutoff)
    order_by = f"date <= {cutoff} DESC, horizon DESC, date DESC"
    ranked_df = with_columns(
        facts,
        place=f"row_number() {ordered_window(['series_id', 'attribute_id'], order_by)}",
    )
    return ranked_df.filter(f"date >= {cutoff} OR place = 1").drop("place")


def get_latest_facts_at_cutoff(facts: DataFrame, dates: RunDates) -> DataFrame:
    """Return the latest fact per series, attribute and horizon as of the cutoff, with age_days."""
    cutoff = date_literal(dates.cutoff)
    feature_keys = ["series_id", "attribute_id", "horizon"]
    return get_latest_rows(
        facts.filter(f"date <= {cutoff}"), feature_keys, ["date"]
    ).selectExpr(
        *feature_keys, "date", "value", f"datediff({cutoff}, date) AS age_days"
    )


def series_facts(
    observations: DataFrame, catalogue: DataFrame, dates: RunDates
) -> DataFrame:
    """Compute levels and changes for every catalogued series, then apply retention."""
    facts = compute_levels_and_changes(
        compute_catalogue_levels(observations, catalogue)
    )
    return apply_retention_with_carry_forward(facts, dates)


def filter_national_series(df: DataFrame) -> DataFrame:
    return df.filter(f"series_id IN {tuple(NATIONAL_SERIES)}")


def with_national_codes(df: DataFrame) -> DataFrame:
    """Add the level attribute_id of each row's national series."""
    codes = {
        series_id: LEVEL_ATTRIBUTES[kind] for series_id, kind in NATIONAL_SERIES.items()
    }
    return with_columns(df, attribute_id=_lookup_expr("series_id", codes))


def macro_facts(responses: DataFrame, dates: RunDates) -> DataFrame:
    """Compute national facts (date, attribute_id, horizon, value) from one response per series.

    The result is empty unless all three national series have a response.
    """
    # This global aggregation collects at most three rows, one per series.
    complete_responses = (
        filter_national_series(responses)
        .selectExpr(
            "collect_list(struct(series_id, payload_id, observations)) AS responses"
        )
        .filter(f"size(responses) = {len(NATIONAL_SERIES)}")
        .selectExpr("inline(responses)")
    )
    observations = with_national_codes(extract_observations(complete_responses, dates))
    return apply_retention_with_carry_forward(
        compute_levels_and_changes(compute_levels(observations)), dates
    ).drop("series_id")


def compute_current_macro_facts(payloads: DataFrame, dates: RunDates) -> DataFrame:
    """Compute the macro facts the nightly run would publish, without writing them."""
    return macro_facts(
        get_latest_valid_responses(decode_responses(filter_national_series(payloads))),
        dates,
    )


def _lookup_expr(column: str, codes: dict) -> str:
    when_clauses = " ".join(f"WHEN {key!r} THEN {code}" for key, code in codes.items())
    return f"CASE {column} {when_clauses} END"
