"""SQL expressions for parsing, rounding and formatting numbers."""

from crystal_screen.functions import sql

EPSILON = 1e-9
DECIMAL_PATTERN = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = rf"([+-]?{DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?)(?:\([0-9]+\))?"


def parse_number(value: str) -> str:
    """Parse a number such as ``-1.5e-3``, ``.5`` or ``4.21(7)`` as a double, or null if malformed."""
    pattern = sql.text(rf"\A{NUMBER_PATTERN}\z")
    return f"try_cast(regexp_extract({value}, {pattern}, 1) AS double)"


def is_finite(value: str) -> str:
    """Check that a value is finite. Also false for NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('inf'))"


def snap_to_zero(value: str) -> str:
    """Replace magnitudes below ``EPSILON`` with zero to remove floating-point noise."""
    return f"if(abs({value}) < {EPSILON}, 0, {value})"


def round_for_ranking(value: str) -> str:
    """Round to nine decimal places so that floating-point noise does not break ties when ranking."""
    return f"round({value}, 9)"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage from two counts, rounded half up to two decimals using exact integer arithmetic."""
    return f"(((20000 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)) / 100D)"


def format_decimal(value: str) -> str:
    """Format a number with up to six decimal places, without an exponent or trailing zeros."""
    fixed_point = f"string(cast({value} AS decimal(24, 6)))"
    return f"""if({value} = rint({value}), string(bigint({value})),
                  trim(TRAILING '.' FROM trim(TRAILING '0' FROM {fixed_point})))"""
