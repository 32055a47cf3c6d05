"""The manually maintained stock and market lists. Symbols are always matched exactly."""

from pyspark.sql import DataFrame

from tickloom.functions.clauses import partition_window, aggregate, with_columns
from tickloom.operators.bloom import narrowed


def listings(stocks: DataFrame, markets: DataFrame, *extra_cols: str) -> DataFrame:
    """Union both lists as source, symbol_id, symbol and ``extra_cols``, without deduplicating."""
    return stocks.selectExpr(
        "'stocks' AS source", "stock_id AS symbol_id", "symbol", *extra_cols
    ).unionByName(
        markets.selectExpr(
            "'markets' AS source", "market_id AS symbol_id", "symbol", *extra_cols
        )
    )


def flag_shared_ids(listings_df: DataFrame) -> DataFrame:
    """Flag ids used by both lists. Each list assigns its own ids, so an id occurs at most twice."""
    return with_columns(
        listings_df, id_shared=f"count(*) {partition_window(['symbol_id'])} > 1"
    )


def count_listings(listings_df: DataFrame) -> DataFrame:
    return aggregate(
        listings_df.filter("symbol IS NOT NULL"), ["symbol"], n_listings="count(*)"
    )


def build_symbol_universe(stocks: DataFrame, markets: DataFrame) -> DataFrame:
    """Return every listing with a shared-id flag and the number of listings for its symbol."""
    listings_df = listings(stocks, markets, "description")
    return (
        flag_shared_ids(listings_df)
        .join(count_listings(listings_df), "symbol", "left")
        .selectExpr(
            *listings_df.columns, "id_shared", "coalesce(n_listings, 0) AS n_listings"
        )
    )


def get_sector_members(stocks: DataFrame) -> DataFrame:
    """Return distinct (sector_id, symbol) pairs. A symbol listed in two sectors belongs to both."""
    return stocks.select("sector_id", "symbol").dropna().distinct()


def with_sector_names(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add ``sector``, null where the sector_id is null or unknown."""
    return df.join(
        sectors.selectExpr("sector_id", "description AS sector"), "sector_id", "left"
    )


def semi_join_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep rows whose symbol is in ``symbols``. Duplicates in ``symbols`` don't multiply rows."""
    return df.join(symbols.select("symbol"), "symbol", "left_semi")


def prefilter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Apply a Bloom filter on ``symbols`` right after the scan. A few false positives may remain.

    This is only an optimisation ahead of a join. Unlike a join, it is safe on skewed raw data.
    """
    return narrowed(df, symbols, "symbol")
