"""Date expressions that are independent of the session time zone."""

from datetime import date, datetime

_ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MICROSECONDS_PER_DAY = 86_400_000_000


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def timestamp_literal(instant: datetime) -> str:
    if instant.utcoffset() is None:
        raise ValueError(f"{instant} needs a time zone to name an instant")
    return f"TIMESTAMP '{instant.isoformat()}'"


def parse_date_prefix(text: str) -> str:
    """Parse the first ten characters as a yyyy-MM-dd date, returning null if invalid.

    Trailing characters are ignored, so an exchange-local timestamp keeps its local date.
    """
    return (
        f"CASE WHEN {text} >= '0001' AND {text} RLIKE '{_ISO_DATE_PATTERN}' "
        f"THEN try_cast(substr({text}, 1, 10) AS DATE) END"
    )


def parse_exact_date(text: str) -> str:
    """Parse the entire string as a yyyy-MM-dd date, returning null if invalid."""
    return f"CASE WHEN octet_length({text}) = 10 THEN {parse_date_prefix(text)} END"


def to_utc_date(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    midnight_micros = f"{micros} - pmod({micros}, {_MICROSECONDS_PER_DAY})"
    return f"date_from_unix_date(int(({midnight_micros}) div {_MICROSECONDS_PER_DAY}))"


def month_index(date_expr: str) -> str:
    """Return an index that increases by one for each calendar month."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def weekdays_between(start_date: str, end_date: str) -> str:
    """Count the weekdays (Monday to Friday) strictly between ``start_date`` and a later ``end_date``."""
    return f"int({_weekdays_before(end_date)} - {_weekdays_before(f'date_add({start_date}, 1)')})"


def _weekdays_before(date_expr: str) -> str:
    days_since_first_monday = f"datediff({date_expr}, DATE '0001-01-01')"
    return f"({days_since_first_monday} div 7 * 5 + least({days_since_first_monday} % 7, 5))"
