"""Store initialization. This is separate from the nightly run, which never creates a table."""

from pyspark.sql import DataFrame

from tickloom.schemas import FACT_TABLES, LIST_TABLES, MARKETS, STOCKS
from tickloom.sinks.loads import LoadResult
from tickloom.sinks.store import Store, Table
from tickloom.sources.inputs import Inputs
from tickloom.sources.symbols import listings


def create_missing_tables(store: Store) -> list[Table]:
    """Create the four reference tables and two fact tables if they do not already exist."""
    return [store.create(spec) for spec in (*LIST_TABLES, *FACT_TABLES)]


def load_list_tables(inputs: Inputs, store: Store) -> list[LoadResult]:
    """Overwrite the four reference tables with the inputs of the same names, validating keys."""
    return [store.table(spec.name).replace(inputs.read(spec)) for spec in LIST_TABLES]


def read_stored_listings(store: Store) -> DataFrame:
    """Read the listings from the store's stocks and markets tables."""
    return listings(store.table(STOCKS.name).read(), store.table(MARKETS.name).read())
