"""Floating-point expressions that return null for undefined results and treat infinities as valid."""

INFINITY = "double('Infinity')"
NAN = "double('NaN')"

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def double(number: float) -> str:
    """Format a double literal; Spark SQL would parse a bare ``0.01`` as a decimal."""
    return f"{float(number)!r}D"


def is_finite(value: str) -> str:
    """Check that ``value`` is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN {is_finite(value)} THEN {value} END"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, CAST(NULL AS DOUBLE))"


def divide(numerator: str, denominator: str) -> str:
    """Divide two expressions: nonzero/0 is infinity with the numerator's sign, and 0/0 is null."""
    return nan_to_null(
        f"if(({denominator}) = 0, ({numerator}) * {INFINITY}, try_divide({numerator}, {denominator}))"
    )


def clip(value: str, bound: float) -> str:
    """Clip ``value`` to ``[-bound, bound]``, preserving nulls."""
    limit = double(bound)
    return f"if(abs({value}) > {limit}, signum({value}) * {limit}, {value})"


def parse_decimal(text: str) -> str:
    """Parse ``text`` in decimal notation as a finite double, returning null if invalid.

    A plain cast would also accept strings such as ``NaN``, ``1d`` and ``0x1p3``.
    """
    number = finite_or_null(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN {number} END"
