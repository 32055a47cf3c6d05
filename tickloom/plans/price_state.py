"""The price facts and the state needed to update them incrementally.

Every version of the table is committed atomically with these auxiliary tables:

* the current bars of all symbols, listed or not, bucketed so that windows need no shuffle;
* the listings the facts were computed from, each with a revision that changes when its facts do;
* checkpoints of the exponential moving averages;
* the manifest of the landed files that the bars came from.

The nightly, catch-up and streaming jobs all share this state.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.features import resuming
from tickloom.features.price_facts import LISTING_KEYS, detect_id_overlap, price_facts
from tickloom.folders import COMPACT_CODEC, Materializer, scratch_tables
from tickloom.functions.calendar import date_literal
from tickloom.functions.clauses import aggregate, with_columns
from tickloom.operators.changes import diff_rows
from tickloom.plans.incremental import classify_changes, get_bars_to_upsert
from tickloom.schemas import BARS, PRICE_BARS, TableSpec
from tickloom.settings import shuffle_cleanup_enabled
from tickloom.sinks.layouts import bucket_count
from tickloom.sinks.loads import LoadResult, load_failures, skipped_result
from tickloom.sinks.store import FROM_DATE, AuxiliaryTable, Table, Transaction
from tickloom.sources import manifest
from tickloom.sources.bars import SYMBOL_KEY, apply_retention_cutoff
from tickloom.sources.inputs import Inputs
from tickloom.sources.symbols import (
    semi_join_symbols,
    prefilter_by_symbols,
    flag_shared_ids,
)
from tickloom.threads import run_concurrently

LISTINGS = TableSpec(
    "listings",
    {
        "source": "string",
        "symbol_id": "bigint",
        "symbol": "string",
        "revision": "bigint",
    },
    key=("source", "symbol_id"),
)
ADJUSTED_BARS = replace(BARS, columns={**BARS.columns, "volume": "double"})

# Rebucket the bars once they need this multiple of their current bucket count.
BUCKET_GROWTH = 2

_EVER = date_literal(date.min)


@contextmanager
def price_state(
    table: Table, dates: RunDates, adjust_splits: bool = False
) -> Iterator[PriceState]:
    """Open the table's state in a transaction. Uncommitted changes are discarded on exit."""
    with (
        shuffle_cleanup_enabled(table.spark),
        table.begin() as transaction,
        scratch_tables(COMPACT_CODEC) as materialize,
    ):
        yield PriceState(transaction, dates, adjust_splits, materialize)


class PriceState:
    """Transactional access to the price facts and their auxiliary tables.

    Either call ``rebuild``, or ingest new bars and call ``recompute``. Then call ``commit``.
    """

    def __init__(
        self,
        transaction: Transaction,
        dates: RunDates,
        adjust_splits: bool,
        stored: Materializer,
    ):
        self._facts = transaction
        self._dates = dates
        self._stored = stored
        self._bar_spec = ADJUSTED_BARS if adjust_splits else BARS
        price_basis = "adjusted for splits" if adjust_splits else "as delivered"
        self._rules = f"{dates.history_start} to {dates.as_of} {price_basis}, kept from {dates.cutoff}"
        self._changed_days = BARS.empty(transaction.spark).select(*BARS.key)
        self._is_touched = False

    @property
    def is_resumable(self) -> bool:
        """Whether the stored facts, if any, have saved state and use the same run settings."""
        stored_rules = self._facts.notes.get("rules")
        return stored_rules == self._rules or (
            stored_rules is None and not self._facts.version().parts
        )

    @property
    def bars(self) -> AuxiliaryTable:
        return self._facts.companion(self._bar_spec)

    @property
    def listings(self) -> AuxiliaryTable:
        return self._facts.companion(LISTINGS)

    @property
    def checkpoints(self) -> AuxiliaryTable:
        return self._facts.companion(resuming.CHECKPOINTS)

    @property
    def consumed_files(self) -> AuxiliaryTable:
        return self._facts.companion(manifest.MANIFEST)

    def rebuild(
        self, inputs: Inputs, listings_df: DataFrame, with_checkpoints: bool
    ) -> LoadResult:
        """Rebuild the state from all landed bars, scanning and deduplicating them once.

        If ``with_checkpoints`` is false, each listing is checkpointed when it is first recomputed.
        """
        self._facts.companions.clear()
        spark = inputs.spark
        files_df = inputs.files(PRICE_BARS)
        loads = [
            lambda: self._replace_bars(inputs),
            lambda: self.listings.replace(
                with_columns(listings_df, revision=_generate_revision_id())
            ),
            lambda: self._note_consumed(inputs, files_df),
        ]
        run_concurrently(spark, loads)
        bars_df, listings_df = self.bars.read(), self.listings.read()
        loads = [
            lambda: self._facts.replace(price_facts(bars_df, listings_df, self._dates))
        ]
        if with_checkpoints:
            all_listings_df = with_columns(
                listings_df.select(*LISTING_KEYS), changed_from=_EVER
            )
            recompute_bars_df = resuming.get_bars_to_recompute(
                bars_df, all_listings_df, self.checkpoints.read()
            )
            loads.append(
                lambda: self.checkpoints.replace(
                    resuming.build_checkpoints(recompute_bars_df)
                )
            )
        return run_concurrently(spark, loads)[0]

    def take_new_files(self, inputs: Inputs) -> None:
        """Update the bars from the files that are not yet in the manifest.

        A full reload only happens if a file was modified or removed. Split-adjusted bars also
        depend on a symbol's other fetches, so those are reread for the symbols with new rows.
        """
        files_df = inputs.files(PRICE_BARS)
        landed_df = inputs.read(PRICE_BARS)
        stored_known_at = self._facts.notes.get("known_at")
        watermark = datetime.fromisoformat(stored_known_at) if stored_known_at else None
        batch = manifest.get_incremental_batch(
            landed_df, files_df, self.consumed_files.read(), inputs.known_at, watermark
        )
        if batch is None:
            return
        if batch.is_everything:
            self._reconcile(self.bars.read(), inputs.bars(self._dates))
        elif inputs.adjust_splits:
            symbols_df = self._stored(batch.rows.select(*SYMBOL_KEY).distinct())
            existing_df = semi_join_symbols(
                prefilter_by_symbols(self.bars.read(), symbols_df), symbols_df
            )
            self._reconcile(existing_df, inputs.bars(self._dates, symbols_df))
        else:
            self.take_deliveries(batch.rows)
        self._note_consumed(inputs, files_df)

    def take_deliveries(self, landed_df: DataFrame) -> None:
        """Upsert landed rows into the bars. An older delivery never overwrites a newer one."""
        self._apply(get_bars_to_upsert(landed_df, self.bars, self._dates))

    def recompute(self, listings_df: DataFrame) -> LoadResult | None:
        """Sync the facts with the bars and ``listings_df``; return None if no facts would remain.

        If a listing changed, the facts of its id are fully recomputed or deleted. Other ids resume
        just before their symbol's earliest changed bar. Duplicate keys raise ``KeyViolationError``.
        """
        listings_df, bars_df = (
            self._stored(listings_df.select("source", *LISTING_KEYS)),
            self.bars.read(),
        )
        pending_df = self._stored(self._work(listings_df))
        if pending_df.isEmpty():
            return skipped_result(self._facts.name, "no listing or bar has changed")
        if semi_join_symbols(
            apply_retention_cutoff(bars_df, self._dates), listings_df
        ).isEmpty():
            return None
        shared_ids_df = pending_df.filter("id_shared")
        if has_shared_ids := not shared_ids_df.isEmpty():
            detect_id_overlap(listings_df, bars_df, self._dates).require_unique_keys()
        changed_df = pending_df.drop("id_shared")
        saved_checkpoints_df = self.checkpoints.read()
        recompute_bars_df = resuming.get_bars_to_recompute(
            prefilter_by_symbols(bars_df, changed_df),
            changed_df,
            saved_checkpoints_df,
            self._stored,
        )
        start_dates_df = aggregate(
            recompute_bars_df,
            ["symbol_id"],
            date="min(date)",
            resume_from="min(resume_from)",
        )
        start_dates_df = self._stored(start_dates_df)
        delete_keys = [_get_earliest_dates(pending_df, start_dates_df, "resume_from")]
        if has_shared_ids:
            delete_keys = self._by_day(
                *delete_keys,
                shared_ids_df.filter(f"changed_from > {_EVER}"),
                recompute_bars_df,
            )
        checkpoints_df = resuming.build_checkpoints(recompute_bars_df)
        loads = [
            lambda: self._facts.patch(
                resuming.compute_incremental_facts(recompute_bars_df, self._dates),
                *delete_keys,
            ),
            lambda: self.checkpoints.patch(
                checkpoints_df, _get_earliest_dates(pending_df, start_dates_df, "date")
            ),
            lambda: self.listings.replace(self._revised(listings_df, pending_df)),
        ]
        self._is_touched = True
        return run_concurrently(self._facts.spark, loads)[0]

    def outdate_listings(self) -> None:
        """Invalidate all listings so that a later run recomputes their facts with the new bars."""
        if self._is_touched:
            ids_df = aggregate(
                self.listings.read(), ["symbol_id"], revision="max(revision)"
            )
            self.listings.replace(
                with_columns(ids_df, source="'outdated'", symbol="NULL")
            )

    def commit(self, run_id: str | None = None) -> None:
        """Atomically commit the facts and their auxiliary tables; a no-op if nothing changed."""
        if self._is_touched:
            self._facts.notes["rules"] = self._rules
            self._facts.commit(run_id)

    def _replace_bars(self, inputs: Inputs) -> None:
        with load_failures(self._bar_spec.name):
            bars_df = inputs.bars_by_symbol(self._dates)
        self.bars.replace(
            bars_df, n_buckets=bucket_count(inputs.spark, inputs.estimated_bars())
        )

    def _note_consumed(self, inputs: Inputs, files_df: DataFrame) -> None:
        self.consumed_files.replace(files_df)
        self._facts.notes["known_at"] = inputs.known_at and inputs.known_at.isoformat()
        self._is_touched = True

    def _reconcile(self, existing_df: DataFrame, current_df: DataFrame) -> None:
        """Apply the diff between the existing and current bars.

        A bar redelivered with the same values does not invalidate its facts.
        """
        diff_df = self._stored(diff_rows(existing_df, current_df, BARS.key))
        upserts_df = classify_changes(
            diff_df.filter("action != 'deleted'").drop("action"), existing_df
        )
        self._apply(
            upserts_df.drop("is_newer").union(diff_df.filter("action = 'deleted'"))
        )

    def _apply(self, changes_df: DataFrame) -> None:
        changes_df = self._stored(changes_df)
        if not (n_changes := changes_df.count()):
            return
        upserts_df = changes_df.filter("action != 'deleted'").drop("action")
        if self.bars.version().parts:
            self.bars.patch(
                upserts_df, changes_df.filter("action != 'inserted'").select(*BARS.key)
            )
            self._grow_buckets()
        else:
            self.bars.replace(
                upserts_df, n_buckets=bucket_count(self._facts.spark, n_changes)
            )
        changed_keys_df = changes_df.filter("action != 'unchanged'").select(*BARS.key)
        self._changed_days, self._is_touched = (
            self._changed_days.union(changed_keys_df),
            True,
        )

    def _grow_buckets(self) -> None:
        """Rebucket the bars as the table grows, since one task computes each bucket's facts."""
        target_buckets = bucket_count(self._facts.spark, self.bars.n_stored_rows())
        if target_buckets >= BUCKET_GROWTH * (
            self.bars.version().n_buckets or target_buckets
        ):
            self.bars.replace(self.bars.read(), n_buckets=target_buckets)

    def _work(self, listings_df: DataFrame) -> DataFrame:
        """Return the listings to recompute, with changed_from and id_shared.

        Delisted ids have a null symbol.
        """
        diff_df = diff_rows(self.listings.read(), listings_df, LISTINGS.key)
        edited_ids_df = diff_df.select("symbol_id").distinct()
        listings_df = flag_shared_ids(listings_df)
        full_refresh_df = with_columns(
            edited_ids_df.join(listings_df, "symbol_id", "left"), changed_from=_EVER
        )
        changed_df = aggregate(self._changed_days, SYMBOL_KEY, changed_from="min(date)")
        incremental_df = listings_df.join(edited_ids_df, "symbol_id", "left_anti").join(
            changed_df, "symbol"
        )
        return full_refresh_df.unionByName(incremental_df).drop("source")

    def _by_day(
        self,
        stale_ranges_df: DataFrame,
        shared_ids_df: DataFrame,
        recompute_bars_df: DataFrame,
    ) -> list[DataFrame]:
        """Replace range deletes with per-date delete keys for shared ids.

        When two symbols share an id, only the date distinguishes their facts.
        """
        recomputed_df = recompute_bars_df.filter("date >= resume_from").join(
            shared_ids_df, list(LISTING_KEYS), "left_semi"
        )
        changed_df = self._changed_days.join(shared_ids_df, "symbol")
        stale_dates_df = recomputed_df.select("symbol_id", "date").union(
            changed_df.select("symbol_id", "date")
        )
        return [
            stale_ranges_df.join(shared_ids_df, "symbol_id", "left_anti"),
            stale_dates_df.distinct(),
        ]

    def _revised(self, listings_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        unchanged_df = (
            self.listings.read()
            .drop("symbol")
            .join(pending_df, "symbol_id", "left_anti")
        )
        revision_expr = f"coalesce(revision, {_generate_revision_id()}) AS revision"
        joined_df = listings_df.join(unchanged_df, list(LISTINGS.key), "left")
        return joined_df.selectExpr(*listings_df.columns, revision_expr)


def _get_earliest_dates(
    pending_df: DataFrame, start_dates_df: DataFrame, date_col: str
) -> DataFrame:
    """Return the earlier of each id's first change and its ``date_col`` in ``start_dates_df``."""
    dates_df = pending_df.select("symbol_id", "changed_from").union(
        start_dates_df.select("symbol_id", date_col)
    )
    return aggregate(dates_df, ["symbol_id"], **{FROM_DATE: "min(changed_from)"})


def _generate_revision_id() -> str:
    """Return a random revision id as a SQL bigint literal.

    Random ids prevent a replica of the facts from mistaking another store's revisions for its own.
    """
    return f"{secrets.randbits(63)}L"
