"""Sector-level return statistics."""

from pyspark.sql import DataFrame

from tickloom.analytics.economy import with_macro_features
from tickloom.dates import RunDates
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.operators.groups import (
    MAX_GROUP_ROWS,
    Groups,
    find_skewed_keys,
    apply_per_group,
)
from tickloom.sources.symbols import get_sector_members, with_sector_names


def compute_sector_returns(
    returns: DataFrame,
    stocks: DataFrame,
    sectors: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the mean, exact median and standard deviation of member returns per sector and day."""
    members = get_sector_members(stocks)

    def summarize(df: DataFrame, groups: Groups) -> DataFrame:
        ranked = groups.with_totals(
            groups.with_position(df, "place"), n_returns="count(*)"
        )
        return aggregate(
            ranked,
            groups.keys,
            n_symbols="count(*)",
            mean_return="avg(value)",
            median_return="avg(value) FILTER (WHERE place * 2 BETWEEN n_returns AND n_returns + 2)",
            dispersion="stddev_samp(value)",
        )

    daily_stats = apply_per_group(
        returns.join(members, "symbol"),
        Groups(["date", "sector_id"], ["value", "symbol"]),
        find_skewed_keys(members, ["sector_id"], max_group_rows),
        summarize,
    )
    return with_sector_names(daily_stats, sectors).select(
        "sector_id",
        "date",
        "sector",
        "n_symbols",
        "mean_return",
        "median_return",
        "dispersion",
    )


def compute_returns_by_rate_move(
    returns: DataFrame,
    stocks: DataFrame,
    sectors: DataFrame,
    macro_facts: DataFrame,
    dates: RunDates,
) -> DataFrame:
    """Summarize daily mean sector returns by the sign of the three-month interest rate change."""
    member_returns = returns.join(get_sector_members(stocks), "symbol")
    daily_returns = aggregate(
        member_returns, ["sector_id", "date"], day_return="avg(value)"
    )
    change_column = "interest_change_3"
    labelled = with_columns(
        with_macro_features(daily_returns, macro_facts, dates, [change_column]).filter(
            f"{change_column} IS NOT NULL"
        ),
        rate_move=f"if({change_column} > 0, 'rising', if({change_column} < 0, 'falling', 'flat'))",
    )
    rate_move_stats = aggregate(
        labelled,
        ["sector_id", "rate_move"],
        n_days="count(*)",
        mean_return="avg(day_return)",
        sd_return="stddev_samp(day_return)",
    )
    return with_sector_names(rate_move_stats, sectors).select(
        "sector_id", "rate_move", "sector", "n_days", "mean_return", "sd_return"
    )
