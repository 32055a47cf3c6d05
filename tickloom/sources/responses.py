"""Parse and validate the statistics service's JSON responses entirely in the JVM.

A response holds one series' full history: ``{"observations": [{"date": ..., "value": ...}]}``.
Its status is the first of these that applies:

* ``bad_json``: the payload is null, or not exactly one well-formed JSON object;
* ``no_observations``: the observations field is missing, not an array, or empty;
* ``bad_date``: an element has no valid yyyy-MM-dd date;
* ``bad_value``: a value is neither blank nor a finite decimal number;
* ``repeated_date``: a date is duplicated;
* ``ok``: the response is valid.
"""

import logging

from pyspark.sql import DataFrame

from tickloom.dates import RunDates
from tickloom.functions.calendar import date_literal, parse_exact_date
from tickloom.functions.clauses import aggregate, with_columns, struct
from tickloom.functions.numbers import parse_decimal
from tickloom.operators.latest import get_latest_rows
from tickloom.operators.reshape import add_columns_with_pushdown_barrier

log = logging.getLogger(__name__)

SERIES_KEY = ("series_id",)
RESPONSE_ORDER = ("fetched_at", "payload_id")

_TASKS_PER_SPLIT = 16
_OBSERVATION_SCHEMA = "struct<date: string, value: string>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'flaw')"
)

# from_json stops after the first value and ignores trailing content. To detect such content, wrap
# the payload in a two-element array whose second element holds the payload's checksum (``seal``).
_PAYLOAD_CHECKSUM = "string(xxhash64(payload))"
_ENVELOPE = f"""concat('{{"parts": [', payload, ', {{"seal": "', {_PAYLOAD_CHECKSUM}, '"}}]}}')"""


def decode_responses(payloads: DataFrame) -> DataFrame:
    """Replace ``payload`` with its validation ``status`` and typed ``observations``.

    ``observations`` is null unless the payload is an object with an observations array. All
    elements are kept, and unparsable dates and values become null.
    """
    passthrough_columns = [column for column in payloads.columns if column != "payload"]
    observation_sql = struct(
        {"date": parse_exact_date("e.date"), "value": parse_decimal("e.value")}
    )
    parsed = add_columns_with_pushdown_barrier(
        _parse_payloads(_repartition_for_parsing(payloads)),
        observations=f"transform(elements, e -> {observation_sql})",
    )
    status_sql = """CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN coalesce(array_size(elements), 0) = 0 THEN 'no_observations'
        WHEN NOT fits_schema OR exists(observations, o -> o.date IS NULL) THEN 'bad_date'
        WHEN size(filter(elements, e -> e.value != ''))
            > size(filter(observations, o -> o.value IS NOT NULL)) THEN 'bad_value'
        WHEN size(array_distinct(observations.date)) < size(observations) THEN 'repeated_date'
        ELSE 'ok' END"""
    return add_columns_with_pushdown_barrier(parsed, status=status_sql).select(
        *passthrough_columns, "status", "observations"
    )


def validate_responses(payloads: DataFrame) -> DataFrame:
    """Return payload_id, series_id, status and, if valid, n_observations per distinct response."""
    decoded = decode_responses(payloads.select("payload_id", "series_id", "payload"))
    count_sql = "CASE WHEN status = 'ok' THEN bigint(size(observations)) END"
    return (
        with_columns(decoded, n_observations=count_sql).drop("observations").distinct()
    )


def get_latest_valid_responses(decoded: DataFrame) -> DataFrame:
    """Return the latest valid response for each series, skipping invalid responses entirely."""
    return get_latest_rows(
        decoded.filter("status = 'ok'").drop("status"), SERIES_KEY, RESPONSE_ORDER
    )


def extract_observations(responses: DataFrame, dates: RunDates) -> DataFrame:
    """Explode responses into rows of series_id, date, value and payload_id through ``as_of``."""
    observations = responses.selectExpr(
        "series_id", "inline(observations)", "payload_id"
    )
    return observations.filter(f"date <= {date_literal(dates.as_of)}")


def get_current_observations(payloads: DataFrame, dates: RunDates) -> DataFrame:
    """Return the observations from each series' latest valid response.

    This is the input to all macro features. A series' rows come from a single response regardless
    of how often it was fetched, which bounds the size of downstream per-series windows.
    """
    return extract_observations(
        get_latest_valid_responses(decode_responses(payloads)), dates
    )


def report_rejections(decoded: DataFrame) -> dict[str, int]:
    """Log and return the number of rejected deliveries per rejection reason."""
    rejections = aggregate(
        decoded.filter("status != 'ok'"),
        ["status"],
        n_rejected="count(*)",
        example="max(struct(payload_id, series_id))",
    ).collect()
    for status, n_rejected, example in sorted(rejections):
        log.warning(
            "rejected %d responses as %s, such as %d of %r",
            n_rejected,
            status,
            *example,
        )
    return {row.status: row.n_rejected for row in rejections}


def _parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add is_object, fits_schema and ``elements``, the observations array with string fields.

    Nearly all responses match the declared schema. Only the rest are reparsed with fallback
    schemas: ``loose`` accepts an observations array of any type, and ``bare`` accepts any object.
    """
    parsed = add_columns_with_pushdown_barrier(
        payloads,
        typed=_parse_envelope_sql(f"observations: array<{_OBSERVATION_SCHEMA}>"),
    )
    with_fallbacks = add_columns_with_pushdown_barrier(
        add_columns_with_pushdown_barrier(
            parsed, fits_schema=_is_valid_envelope_sql("typed")
        ),
        loose=f"if(fits_schema, NULL, {_parse_envelope_sql('observations: array<string>')})",
        bare=f"if(fits_schema, NULL, {_parse_envelope_sql()})",
    )
    return add_columns_with_pushdown_barrier(
        with_fallbacks,
        is_object=f"fits_schema OR {_is_valid_envelope_sql('bare')}",
        elements=f"""CASE
            WHEN fits_schema THEN get(typed.parts, 0).observations
            WHEN {_is_valid_envelope_sql("loose")}
            THEN transform(get(loose.parts, 0).observations, e -> from_json(e, '{_OBSERVATION_SCHEMA}'))
            END""",
    )


def _parse_envelope_sql(*fields: str) -> str:
    fields_ddl = ", ".join([*fields, "seal: string"])
    schema = f"struct<parts: array<struct<{fields_ddl}>>, flaw: string>"
    return f"from_json({_ENVELOPE}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _is_valid_envelope_sql(column: str) -> str:
    return (
        f"coalesce({column}.flaw IS NULL AND array_size({column}.parts) = 2"
        f" AND get({column}.parts, 0) IS NOT NULL AND get({column}.parts, 1).seal = {_PAYLOAD_CHECKSUM}, false)"
    )


def _repartition_for_parsing(payloads: DataFrame) -> DataFrame:
    """Repartition for parallelism, as highly compressed JSON can yield too few input partitions."""
    n_partitions = payloads.rdd.getNumPartitions()
    target_partitions = min(
        payloads.sparkSession.sparkContext.defaultParallelism,
        n_partitions * _TASKS_PER_SPLIT,
    )
    return (
        payloads.repartition(target_partitions)
        if 0 < n_partitions <= target_partitions
        else payloads
    )
