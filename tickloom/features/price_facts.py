"""The 58 price features of every listed stock and market, keyed by symbol_id."""

import logging
from enum import Enum

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.errors import KeyViolationError
from tickloom.features.indicators import BAR_ATTRIBUTES
from tickloom.features.prices import (
    ALL_FEATURES,
    FeatureSet,
    compute_feature_columns,
    compute_feature_rows,
)
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.operators.joins import fan_out_join
from tickloom.schemas import PRICE_FACTS
from tickloom.sources.bars import get_deliveries_in_range, apply_retention_cutoff
from tickloom.sources.symbols import (
    semi_join_symbols,
    listings,
    prefilter_by_symbols,
    flag_shared_ids,
    with_sector_names,
)

log = logging.getLogger(__name__)

# An id can map to two symbols and a symbol to many ids, so a series needs this composite key.
LISTING_KEYS = ("symbol_id", "symbol")


class IdOverlap(Enum):
    """Whether any id has both stock and market facts. Same-date overlap causes duplicate keys."""

    NONE = 0
    OTHER_DATES = 1
    SAME_DATES = 2

    def require_unique_keys(self) -> None:
        if self is IdOverlap.SAME_DATES:
            log.error("an id that both lists use has bars on the same date under each")
            raise KeyViolationError("the price facts would repeat a key")


def price_facts(
    bars: DataFrame,
    listings_df: DataFrame,
    dates: RunDates,
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    """Compute indicator and OHLCV facts (date, symbol_id, attribute_id, horizon, value).

    Ids are joined before the bars are exploded into facts, to avoid shuffling the exploded rows.
    """
    bars_with_ids = _with_symbol_ids(bars, listings_df)
    facts = compute_feature_rows(
        bars_with_ids, dates, features, keys=LISTING_KEYS, with_bar_values=True
    )
    return facts.select(*PRICE_FACTS.columns)


def detect_id_overlap(
    listings_df: DataFrame, deliveries: DataFrame, dates: RunDates
) -> IdOverlap:
    """Return the most severe overlap between the facts of listings that share an id.

    ``deliveries`` only needs symbol and date columns and may contain duplicates.
    """
    shared_id_listings = flag_shared_ids(listings_df).filter("id_shared")
    symbol_dates = (
        apply_retention_cutoff(
            prefilter_by_symbols(deliveries, shared_id_listings), dates
        )
        .select("symbol", "date")
        .distinct()
    )
    daily_sources = aggregate(
        symbol_dates.join(shared_id_listings, "symbol"),
        ["symbol_id", "date"],
        one="min(source)",
        other="max(source)",
    )
    overlap_expr = f"""CASE WHEN bool_or(one != other) THEN {IdOverlap.SAME_DATES.value}
        WHEN min(one) != max(other) THEN {IdOverlap.OTHER_DATES.value} END"""
    max_overlap_df = aggregate(
        daily_sources, ["symbol_id"], overlap=overlap_expr
    ).selectExpr("max(overlap)")
    return IdOverlap(max_overlap_df.first()[0] or IdOverlap.NONE.value)


def get_loadable_listings(
    listings_df: DataFrame, raw_bars: DataFrame, dates: RunDates
) -> DataFrame:
    """Return the listings, or an empty DataFrame if duplicate keys would fail the fact load.

    Reports use this to stay consistent with the stored table without building it.
    """
    try:
        detect_id_overlap(
            listings_df, get_deliveries_in_range(raw_bars, dates), dates
        ).require_unique_keys()
    except KeyViolationError:
        return listings_df.limit(0)
    return listings_df


def build_feature_matrix(
    bars: DataFrame,
    listings_df: DataFrame,
    dates: RunDates,
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    """Build one wide row per symbol_id and date directly from the bars, avoiding a pivot."""
    wide_df = compute_feature_columns(
        _with_symbol_ids(bars, listings_df),
        dates,
        features,
        keys=LISTING_KEYS,
        carry=list(BAR_ATTRIBUTES),
    )
    bar_value_exprs = (f"double({column}) AS {column}" for column in BAR_ATTRIBUTES)
    return wide_df.selectExpr("symbol_id", "date", *features.series, *bar_value_exprs)


def get_feature_codes(
    features: FeatureSet = ALL_FEATURES,
) -> dict[str, tuple[int, int]]:
    """Map each feature column of ``build_feature_matrix`` to its (attribute_id, horizon)."""
    codes = {
        name: (indicator.attribute_id, h)
        for name, (indicator, h) in features.series.items()
    }
    return codes | {column: (code, 0) for column, code in BAR_ATTRIBUTES.items()}


def pivot_facts(facts: DataFrame, features: FeatureSet = ALL_FEATURES) -> DataFrame:
    """Pivot stored facts into the same wide rows that ``build_feature_matrix`` returns."""
    pivot_exprs = {
        name: f"max(value) FILTER (WHERE attribute_id = {code} AND horizon = {horizon})"
        for name, (code, horizon) in get_feature_codes(features).items()
    }
    return aggregate(facts, ["symbol_id", "date"], **pivot_exprs)


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest fact for each series, even if its value is null or non-finite."""
    series_keys = [
        column for column in facts.columns if column not in ("date", "value")
    ]
    latest_facts = aggregate(
        facts, series_keys, value="max_by(value, date)", date="max(date)"
    )
    return latest_facts.select(*facts.columns)


def build_labelled_screen(
    bars: DataFrame,
    stocks: DataFrame,
    markets: DataFrame,
    sectors: DataFrame,
    attribute_codes: DataFrame,
    dates: RunDates,
) -> DataFrame:
    """Return the latest value of each feature per listing, with sector and attribute names."""
    listings_df = listings(
        stocks, with_columns(markets, sector_id="CAST(NULL AS BIGINT)"), "sector_id"
    )
    latest_facts = get_latest_facts(
        compute_feature_rows(
            semi_join_symbols(bars, listings_df), dates, with_bar_values=True
        )
    )
    enriched_facts = fan_out_join(
        latest_facts, with_sector_names(listings_df, sectors), "symbol"
    )
    return enriched_facts.join(attribute_codes, "attribute_id", "left").select(
        "source",
        "symbol_id",
        "symbol",
        "sector",
        "attribute_id",
        "attribute_name",
        "horizon",
        "date",
        "value",
    )


def _with_symbol_ids(bars: DataFrame, listings_df: DataFrame) -> DataFrame:
    return fan_out_join(bars, listings_df.select(*LISTING_KEYS), "symbol")
