"""Nightly full refresh: recompute every feature and replace both fact tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.errors import SourceError
from tickloom.features import macro
from tickloom.folders import Folder, temporary
from tickloom.plans.price_state import price_state
from tickloom.schemas import MACRO_FACTS, MACRO_PAYLOADS, MACRO_SERIES, PRICE_FACTS
from tickloom.sinks.loads import LoadResult, LoadTarget, attempt, skipped_result
from tickloom.sinks.store import Store, Table
from tickloom.sources.inputs import Inputs
from tickloom.sources.responses import (
    decode_responses,
    get_latest_valid_responses,
    extract_observations,
    report_rejections,
)
from tickloom.threads import run_concurrently

log = logging.getLogger(__name__)


def run_nightly(
    inputs: Inputs,
    store: Store,
    dates: RunDates,
    *,
    price_table: str = PRICE_FACTS.name,
    macro_table: str = MACRO_FACTS.name,
    run_id: str | None = None,
    tolerate_unreadable_list: bool = False,
    with_checkpoints: bool = False,
    parallel: bool = True,
) -> list[LoadResult]:
    """Run the price and macro branches and return their load results.

    The tables are committed separately, so a failure in one branch doesn't affect the other.
    Restarting an interrupted run with the same ``run_id`` skips the tables it already replaced.
    If ``parallel`` is false, the macro branch runs after the price branch.
    """
    _record_run(store, dates, inputs.adjust_splits)

    def run_branch(name: str, refresh_fn: Callable[..., LoadResult]) -> LoadResult:
        table = store.table(name)
        if table.was_loaded_by(run_id):
            return skipped_result(name, f"run {run_id} has already replaced it")
        return refresh_fn(inputs, table, dates, run_id=run_id)

    refresh_prices_fn = partial(
        refresh_prices,
        tolerate_unreadable_list=tolerate_unreadable_list,
        with_checkpoints=with_checkpoints,
    )
    branches = [(price_table, refresh_prices_fn), (macro_table, refresh_macro)]
    jobs = [
        partial(attempt, name, partial(run_branch, name, refresh_fn))
        for name, refresh_fn in branches
    ]
    return run_concurrently(inputs.spark, jobs) if parallel else [job() for job in jobs]


def get_last_run(store: Store) -> tuple[RunDates, bool]:
    """Return the dates and split adjustment flag of the latest nightly run, even if it failed."""
    runs_folder = _get_runs_folder(store)
    if (latest_file := runs_folder.last("*.json")) is None:
        raise SourceError(f"there has been no nightly run in {store.path}")
    metadata = json.loads(runs_folder.read_text(latest_file))
    adjust_splits = metadata.pop("adjust_splits", False)
    return (
        RunDates(**metadata | {"as_of": date.fromisoformat(metadata["as_of"])}),
        adjust_splits,
    )


def refresh_prices(
    inputs: Inputs,
    target: Table,
    dates: RunDates,
    *,
    run_id: str | None = None,
    tolerate_unreadable_list: bool = False,
    with_checkpoints: bool = False,
) -> LoadResult:
    """Replace the price facts and the state that catch-up runs resume from.

    With ``tolerate_unreadable_list``, an unreadable symbol list is skipped and the facts of its
    symbols are dropped. ``with_checkpoints`` costs an extra pass over the stored bars, but avoids
    reprocessing each symbol's full history on its first catch-up.
    """
    if target.was_loaded_by(run_id):
        return skipped_result(target.name, f"{run_id} is already in it")
    listings_df = (
        inputs.readable_listings() if tolerate_unreadable_list else inputs.listings()
    )
    with price_state(target, dates, inputs.adjust_splits) as state:
        result = state.rebuild(inputs, listings_df, with_checkpoints)
        if result.outcome == "loaded":
            state.commit(run_id)
        return result


def refresh_macro(
    inputs: Inputs, target: LoadTarget, dates: RunDates, *, run_id: str | None = None
) -> LoadResult:
    """Replace the macro facts. Raise ``SourceError`` if a national series has no valid response."""
    with temporary(
        decode_responses(macro.filter_national_series(inputs.read(MACRO_PAYLOADS)))
    ) as decoded_df:
        report_rejections(decoded_df)
        responses_df = get_latest_valid_responses(decoded_df)
        valid_ids = {
            row.series_id for row in responses_df.select("series_id").collect()
        }
        if missing_ids := sorted(macro.NATIONAL_SERIES.keys() - valid_ids):
            raise SourceError(
                f"there is no sound response for {', '.join(missing_ids)}"
            )
        return load_macro_facts(responses_df, target, dates, run_id)


def load_macro_facts(
    responses_df: DataFrame,
    target: LoadTarget,
    dates: RunDates,
    run_id: str | None = None,
) -> LoadResult:
    """Compute macro facts from one response per national series and load them in date order."""
    return target.replace(
        macro.macro_facts(responses_df, dates).orderBy(*MACRO_FACTS.key), run_id
    )


def refresh_series_facts(
    inputs: Inputs, target: LoadTarget, dates: RunDates
) -> LoadResult:
    """Replace the facts of every catalogued macro series, logging skipped series and responses."""
    catalogue_df = inputs.read(MACRO_SERIES)
    unknown_df = catalogue_df.join(
        macro.get_known_series(catalogue_df), "series_id", "left_anti"
    )
    n_unknown, example_id = unknown_df.selectExpr("count(*)", "min(series_id)").first()
    if n_unknown:
        log.warning(
            "left out %d series without a known kind, such as %r", n_unknown, example_id
        )
    with temporary(decode_responses(inputs.read(MACRO_PAYLOADS))) as decoded_df:
        report_rejections(decoded_df)
        observations_df = extract_observations(
            get_latest_valid_responses(decoded_df), dates
        )
        return target.replace(macro.series_facts(observations_df, catalogue_df, dates))


def _get_runs_folder(store: Store) -> Folder:
    return Folder(store.spark, f"{store.path}/nightly-runs")


def _record_run(store: Store, dates: RunDates, adjust_splits: bool) -> None:
    runs_folder = _get_runs_folder(store)
    run_number = int((runs_folder.last("*.json") or "0").removesuffix(".json")) + 1
    metadata = asdict(dates) | {"adjust_splits": adjust_splits}
    runs_folder.publish_text(
        f"{run_number:010d}.json", json.dumps(metadata, default=str)
    )
