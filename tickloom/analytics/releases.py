"""Point-in-time macro features and an event study of stock returns around macro releases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.dates import RunDates
from tickloom.features import macro
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import (
    aggregate,
    with_columns,
    ordered_window,
    lag_or_lead,
    cumulative_window,
)
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.as_of import with_values_as_of
from tickloom.operators.latest import get_latest_rows
from tickloom.sources.bars import SYMBOL_KEY
from tickloom.sources.responses import SERIES_KEY
from tickloom.sources.symbols import get_sector_members

# Number of bars on each side of an event, and in the preceding window used for the baseline mean.
EVENT_BARS = 5
BASELINE_BARS = 60

# A stock is included only if it trades within this many days after the release.
MAX_DELAY_DAYS = 7


def with_published_macro(
    df: DataFrame, releases: DataFrame, dates: RunDates
) -> DataFrame:
    """Add the 15 macro features to each retained row, using only data published by its date.

    Features are recomputed for every release or revision date, so later revisions never leak into
    earlier rows. With only three series, that work is bounded by the number of calendar days.
    """
    dated_releases = macro.filter_national_series(releases).dropna(
        subset=["observation_date", "release_date"]
    )
    published = with_columns(
        dated_releases,
        since=f"greatest(observation_date, release_date, {date_literal(dates.cutoff)})",
    ).filter(f"since <= {date_literal(dates.as_of)}")
    observation_keys = ["series_id", "observation_date"]
    versions = with_columns(
        get_latest_rows(
            published, [*observation_keys, "since"], ["release_date", "release_id"]
        ),
        until=f"lead(since) {ordered_window(observation_keys, 'since')}",
    )
    vintage_dates = aggregate(published, SERIES_KEY, days="collect_set(since)")
    effective_versions = with_columns(
        macro.with_national_codes(versions).join(broadcast(vintage_dates), "series_id"),
        day="explode(filter(days, day -> day >= since AND (until IS NULL OR day < until)))",
    )
    vintages = effective_versions.selectExpr(
        "struct(series_id, day AS date) AS series_id",
        "observation_date AS date",
        "attribute_id",
        f"{finite_or_null('value')} AS value",
    )
    latest_exprs = {
        name: f"max_by(value, date) FILTER (WHERE attribute_id = {code} AND horizon = {horizon})"
        for name, (code, horizon) in macro.FEATURES.items()
    }
    features = aggregate(
        macro.compute_levels_and_changes(macro.compute_levels(vintages)),
        SERIES_KEY,
        **latest_exprs,
    )
    updates = vintage_dates.selectExpr("series_id", "explode(days) AS date").join(
        features.select("series_id.*", *latest_exprs), ["series_id", "date"], "left"
    )
    columns = {name: name for name in latest_exprs}
    return with_values_as_of(
        df, updates, SERIES_KEY, columns, dates.cutoff, dates.as_of
    )


def compute_release_reactions(
    returns: DataFrame, stocks: DataFrame, releases: DataFrame
) -> DataFrame:
    """Compute abnormal returns by sector and bar offset around each initial national release.

    Bar 0 is a stock's first bar after the release date. The abnormal return is the return minus the
    stock's baseline mean. Stocks with an incomplete baseline or event window are excluded.
    """
    observation_keys = ["series_id", "observation_date"]
    initial_releases = aggregate(
        macro.filter_national_series(releases),
        observation_keys,
        release_date="min(release_date)",
    )
    events = initial_releases.dropna().select("series_id", "release_date").distinct()
    window = ordered_window(SYMBOL_KEY)
    lookback_bars = BASELINE_BARS + EVENT_BARS
    offsets = range(-EVENT_BARS, EVENT_BARS + 1)
    baseline_frame = (
        f"date ROWS BETWEEN {lookback_bars} PRECEDING AND {EVENT_BARS + 1} PRECEDING"
    )
    windowed_returns = with_columns(
        returns,
        earliest=f"greatest(lag(date) {window}, date_sub(date, {MAX_DELAY_DAYS}))",
        usual=f"avg(value) {ordered_window(SYMBOL_KEY, baseline_frame)}",
        around=f"array({', '.join(lag_or_lead('value', -offset, window) for offset in offsets)})",
        position=f"row_number() {window}",
    ).filter(f"position > {lookback_bars} AND around[{2 * EVENT_BARS}] IS NOT NULL")
    # Safe to broadcast: there are at most three events per calendar day.
    event_windows = with_columns(
        windowed_returns, release_date="explode(sequence(earliest, date_sub(date, 1)))"
    ).join(broadcast(events), "release_date")
    event_keys = ["series_id", "release_date", "sector_id"]
    event_returns = event_windows.join(get_sector_members(stocks), "symbol").selectExpr(
        *event_keys, "usual", "posexplode(around) AS (slot, value)"
    )
    sector_stats = aggregate(
        with_columns(event_returns, bar_offset=f"slot - {EVENT_BARS}"),
        [*event_keys, "bar_offset"],
        n_symbols="count(*)",
        mean_abnormal="avg(value - usual)",
        sd_abnormal="stddev_samp(value - usual)",
    )
    return with_columns(
        sector_stats,
        cumulative_abnormal=f"sum(mean_abnormal) {cumulative_window(event_keys, 'bar_offset')}",
    )
