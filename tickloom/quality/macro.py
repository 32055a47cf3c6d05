"""Data quality checks and revision histories for macro series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.features.macro import HORIZONS, LEVEL_ATTRIBUTES
from tickloom.functions.calendar import month_index
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.operators import trailing
from tickloom.operators.groups import (
    MAX_GROUP_ROWS,
    Groups,
    find_skewed_keys,
    apply_per_group,
)
from tickloom.operators.versions import build_version_history
from tickloom.sources.responses import RESPONSE_ORDER, SERIES_KEY, decode_responses


def check_horizon_spans(
    observations_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Count how often a lag of H rows does not span H months, per series and horizon."""
    month = month_index("date")
    lag_specs = {"base": trailing.earlier(month)}
    lagged_df = trailing.trailing_rows(observations_df, SERIES_KEY, lag_specs, horizons)
    return aggregate(
        with_columns(
            lagged_df.filter("base IS NOT NULL"), months=f"int({month} - base)"
        ),
        [*SERIES_KEY, "horizon"],
        n_compared="count(*)",
        n_shifted="count_if(months != horizon)",
        max_months="max(months)",
        first_shifted="min(date) FILTER (WHERE months != horizon)",
    )


def compute_series_coverage(
    catalogue_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Report catalogue and response coverage per series, and why features are missing or stale.

    ``outdated`` means that the features use an older response because the latest is invalid.
    """
    responses_df = decode_responses(payloads_df).selectExpr(
        *SERIES_KEY,
        f"struct({', '.join(RESPONSE_ORDER)}) AS recency",
        "status = 'ok' AS sound",
        "array_max(observations.date) AS last_date",
    )
    response_stats_df = aggregate(
        responses_df.distinct(),
        SERIES_KEY,
        n_responses="count(*)",
        n_sound="count_if(sound)",
        last_date="max_by(last_date, recency) FILTER (WHERE sound)",
        newest_is_sound="max_by(sound, recency)",
    )
    series_df = catalogue_df.selectExpr(
        *SERIES_KEY, "indicator_kind", "true AS catalogued"
    )
    return with_columns(
        series_df.join(response_stats_df, "series_id", "full").fillna(0),
        status=f"""CASE
            WHEN catalogued IS NULL THEN 'uncatalogued'
            WHEN (indicator_kind IN {tuple(LEVEL_ATTRIBUTES)}) IS NOT TRUE THEN 'unknown_kind'
            WHEN n_responses = 0 THEN 'no_response'
            WHEN n_sound = 0 THEN 'all_flawed'
            WHEN NOT newest_is_sound THEN 'outdated'
            ELSE 'ok' END""",
    ).drop("catalogued", "newest_is_sound")


def build_vintages(
    payloads_df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return every published version of each observation, with its validity interval.

    Responses are parsed leniently: elements without a valid date are skipped, unparseable values
    become null, and duplicate dates within a response are resolved by keeping the last element.
    """
    observations_df = (
        decode_responses(payloads_df)
        .selectExpr(
            *SERIES_KEY,
            *RESPONSE_ORDER,
            "posexplode(observations) AS (slot, observation)",
        )
        .selectExpr(
            *SERIES_KEY, *RESPONSE_ORDER, "-slot AS last_first", "observation.*"
        )
        .filter("date IS NOT NULL")
    )

    def build_history(df: DataFrame, groups: Groups) -> DataFrame:
        lagged_df = groups.with_neighbour(df, "previous_id", "payload_id", before=True)
        deduplicated_df = lagged_df.filter("NOT (previous_id <=> payload_id)")
        return build_version_history(deduplicated_df, groups, ["value"])

    groups = Groups([*SERIES_KEY, "date"], [*RESPONSE_ORDER, "last_first"])
    return apply_per_group(
        observations_df,
        groups,
        find_skewed_keys(payloads_df, SERIES_KEY, max_group_rows),
        build_history,
    )
