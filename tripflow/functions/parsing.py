"""Column expressions that parse, repair and label raw text values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.  Parsing uses ``try_cast`` and then decides explicitly what a
failure means, so the behaviour does not depend on the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the two vendors known to the trip data; any other code is unknown.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
UNKNOWN_VENDOR = "unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c) -> Column:
    """An empty field is a missing value."""
    return F.nullif(_col(c), F.lit(""))


# A character that no decimal number holds, though the cast to double takes
# texts with it (5d, NaN, 0x1p3).  One plain class keeps the search fast.
NOT_DECIMAL = r"[^0-9eE+\-. ]"
FULL_DATE = r"^\s*\d{4}-\d{1,2}-\d{1,2}"


def try_number(c) -> Column:
    """Text to double, NULL when the text is not a decimal number."""
    return F.when(~_col(c).rlike(NOT_DECIMAL), _col(c)).try_cast("double")


def try_integer(c) -> Column:
    """Text to a 64-bit integer, rounding half away from zero ('1.5' gives 2).

    NULL when the text is not a number that fits.
    """
    return F.round(try_number(c)).try_cast("long")


def try_datetime(c) -> Column:
    """Wall-clock text to a zone-less timestamp, NULL when not a valid time with a full date."""
    return F.when(_col(c).rlike(FULL_DATE), _col(c)).try_cast("timestamp_ntz")


def strip_minus(c) -> Column:
    """Remove every '-' from the text, which turns a refund positive."""
    return F.replace(_col(c), F.lit("-"), F.lit(""))


def strip_quotes(c) -> Column:
    """Remove every double-quote character, inner ones included."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def strict(raw, parsed: Column, what: str) -> Column:
    """``parsed``, but fail the job when a non-NULL ``raw`` value did not parse.

    ``parsed`` is written once, so the text is parsed once, and the message is
    constant, which keeps the generated code small.
    """
    return F.coalesce(parsed, F.when(_col(raw).isNotNull(), F.raise_error(F.lit(f"unparsable {what}"))))


def to_integer(c, what="integer") -> Column:
    return strict(c, try_integer(c), what)


def to_double(c, what="number") -> Column:
    return strict(c, try_number(c), what)


def to_datetime(c, what="timestamp") -> Column:
    return strict(c, try_datetime(c), what)


def null_to_zero(c) -> Column:
    """A missing charge is no charge."""
    return F.coalesce(_col(c), F.lit(0.0))


def flag_to_boolean(c, false_value="N") -> Column:
    """Only the exact text ``false_value`` is false; NULL and all else is true."""
    return ~_col(c).eqNullSafe(F.lit(false_value))


def decode_labels(c, mapping: dict, default) -> Column:
    """Code to label by ``mapping``; any other code, NULL included, is ``default``."""
    c = _col(c)
    expr = F
    for code, label in mapping.items():
        expr = expr.when(c == F.lit(code), F.lit(label))
    return expr.otherwise(F.lit(default))


def vendor_name(c) -> Column:
    """Vendor code to vendor name; unknown codes and NULL are 'unknown'."""
    return decode_labels(c, VENDOR_NAMES, UNKNOWN_VENDOR)


def money_parts(c) -> tuple[Column, Column]:
    """An amount as an exact decimal (NULL from 1e12 on) and what that leaves out, as a double."""
    value = _col(c)
    exact = value.try_cast("decimal(18,6)")
    return exact, value - F.coalesce(exact.cast("double"), F.lit(0.0))


def money_sum(c, over=None) -> Column:
    """Sum of a money column as a double, per group or over a window.

    Values are summed as decimals, so a total does not depend on partitioning
    and row order as a floating-point sum does.  What the decimals leave out is
    summed beside them, so very large and very small amounts count too.
    """
    exact, rest = (F.sum(part) if over is None else F.sum(part).over(over) for part in money_parts(c))
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + rest
