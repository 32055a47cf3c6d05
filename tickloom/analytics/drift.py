"""Monthly feature drift, measured against a baseline of the preceding twelve months.

Each value is used in thirteen comparisons, so the raw values are shuffled only once, in packed
blocks, and reduced to evenly spaced quantiles. These summaries can be merged, weighted by count,
and each reduction shifts the CDF by at most half the quantile spacing, regardless of the data.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.functions.clauses import with_columns

BASELINE_MONTHS = 12
DECIMALS = 6

# With two reductions per side, the distance is within 2 / N_QUANTILES of the exact value.
N_QUANTILES = 400

SYMBOLS_PER_BUCKET = 5000

_HUGE, _SCALE = 1e15, 2.0**20

_BUCKET_KEYS = ["month_start", "share"]
_FEATURE_KEYS = ["attribute_id", "horizon"]
_SUMMARY_DDL = (
    "attribute_id int, horizon int, month_start date, n bigint, points array<double>"
)
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(_FEATURE_KEYS, pa.int32())
    | {"month_start": pa.date32(), "n": pa.int64(), "points": pa.list_(pa.float64())}
)


def compute_feature_drift(
    feature_matrix: DataFrame,
    feature_codes: Mapping[str, tuple[int, int]],
    n_symbols: int,
    symbols_per_bucket: int = SYMBOLS_PER_BUCKET,
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from the baseline for each feature and month.

    ``feature_matrix`` has symbol_id, date and the columns in ``feature_codes``, for about
    ``n_symbols`` symbols. Only finite values are used, rounded to six decimals.

    Returns attribute_id, horizon, month_start, n_current, n_baseline and distance. Counts are exact
    and the distance is accurate to 0.005. A month is omitted if it or its baseline has no values.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = np.vstack(
                [batch[name].to_numpy(zero_copy_only=False) for name in feature_codes]
            )
            indexed = pa.table(batch.select(_BUCKET_KEYS)).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = indexed.group_by(_BUCKET_KEYS, use_threads=False).aggregate(
                [("row", "list")]
            )
            blocks = [
                _pack_values(values[:, indices])
                for indices in groups["row_list"].to_numpy()
            ]
            yield from groups.select(_BUCKET_KEYS).append_column(
                "block", [blocks]
            ).to_batches()

    def summarise_bucket(bucket: pa.Table) -> pa.Table:
        month = bucket["month_start"][0].as_py()
        records = []
        blocks = [
            _unpack_values(block.as_py()).reshape(len(feature_codes), -1)
            for block in bucket["block"]
        ]
        for code, values in zip(feature_codes.values(), np.hstack(blocks)):
            if len(values := np.sort(values[np.isfinite(values)])):
                quantiles = _compute_quantiles(
                    values, np.arange(1, len(values) + 1) / len(values)
                )
                records.append(
                    dict(
                        zip(
                            _SUMMARY_SCHEMA.names,
                            [*code, month, len(values), quantiles],
                        )
                    )
                )
        return pa.Table.from_pylist(records, _SUMMARY_SCHEMA)

    n_buckets = max(math.ceil(n_symbols / symbols_per_bucket), 1)
    bucketed = with_columns(
        feature_matrix,
        month_start="trunc(date, 'month')",
        share=f"pmod(xxhash64(symbol_id), {n_buckets})",
    )
    packed = bucketed.mapInArrow(
        pack_batches, "month_start date, share bigint, block binary"
    )
    summaries = packed.groupBy(*_BUCKET_KEYS).applyInArrow(
        summarise_bucket, _SUMMARY_DDL
    )
    if n_buckets > 1:
        summaries = summaries.groupBy(*_FEATURE_KEYS, "month_start").applyInArrow(
            _merge_summaries, _SUMMARY_DDL
        )
    return summaries.groupBy(*_FEATURE_KEYS).applyInArrow(
        _compare_to_baseline,
        "attribute_id int, horizon int, month_start date, n_current bigint, n_baseline bigint,"
        " distance double",
    )


def _pack_values(values: np.ndarray) -> bytes:
    """Round and serialise values so that shuffle compression sees long runs of zeros.

    Stored as integer millionths, the values end in zero bytes, which are grouped by byte position.
    Dividing by a power of two keeps them below ``_HUGE``. Values of that magnitude or more need no
    rounding and are left unchanged.
    """
    values = values.astype(np.float64).ravel()
    is_small = abs(values) < _HUGE
    values[is_small] = np.rint(values[is_small] * 10**DECIMALS) / _SCALE
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_values(block: bytes) -> np.ndarray:
    values = np.frombuffer(block, np.uint8).reshape(8, -1).T.flatten().view(np.float64)
    is_small = abs(values) < _HUGE
    values[is_small] = values[is_small] * _SCALE / 10**DECIMALS
    return values


def _compute_quantiles(sorted_values: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the quantiles at the midpoints of equal probability bins, given the CDF ``shares``."""
    return sorted_values[
        np.searchsorted(shares, (np.arange(N_QUANTILES) + 0.5) / N_QUANTILES)
    ]


def _compute_pooled_cdf(summaries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted quantiles of all summaries and the count-weighted CDF at each."""
    quantiles = pc.list_flatten(summaries["points"]).to_numpy()
    order = np.argsort(quantiles)
    weights = np.repeat(summaries["n"].to_numpy(), N_QUANTILES)[order]
    return quantiles[order], weights.cumsum() / weights.sum()


def _merge_summaries(shares: pa.Table) -> pa.Table:
    merged = {
        "n": pc.sum(shares["n"]).as_py(),
        "points": _compute_quantiles(*_compute_pooled_cdf(shares)),
    }
    return pa.Table.from_pylist(
        [shares.slice(0, 1).to_pylist()[0] | merged], _SUMMARY_SCHEMA
    )


def _compute_ks_distance(current: pa.Table, baseline: pa.Table) -> float:
    cdfs = _compute_pooled_cdf(current), _compute_pooled_cdf(baseline)
    thresholds = np.concatenate([quantiles for quantiles, _ in cdfs])
    cdf_values = [
        np.append(0, cdf)[quantiles.searchsorted(thresholds, "right")]
        for quantiles, cdf in cdfs
    ]
    return np.abs(cdf_values[0] - cdf_values[1]).max()


def _compare_to_baseline(months: pa.Table) -> pa.Table:
    months = months.sort_by("month_start")
    epoch_months = (
        months["month_start"].to_numpy().astype("datetime64[M]").astype(np.int64)
    )
    baseline_starts = epoch_months.searchsorted(epoch_months - BASELINE_MONTHS)
    cum_counts = np.cumsum(months["n"])
    indices = np.flatnonzero(baseline_starts < np.arange(len(months)))
    distances = [
        _compute_ks_distance(months[i : i + 1], months[baseline_starts[i] : i])
        for i in indices
    ]
    return pa.table(
        {
            **{
                name: months[name].take(indices)
                for name in (*_FEATURE_KEYS, "month_start")
            },
            "n_current": months["n"].take(indices),
            "n_baseline": cum_counts[indices - 1]
            - np.append(0, cum_counts)[baseline_starts[indices]],
            "distance": pa.array(distances, pa.float64()),
        }
    )
