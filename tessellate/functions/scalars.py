"""Column expressions used throughout the operators.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a plain decimal number: optional minus, digits, optional dot and digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
# The same with an optional leading plus sign as well.
SIGNED_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Scale used when a double amount is turned into an exact decimal. A double
# is read as its shortest round-tripping decimal (4.65 stays 4.65) and then
# held with this many places, enough for any price or sale amount.
MONEY_SCALE = 6


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def strip_control(c: str | Column) -> Column:
    """Remove surrounding characters whose code is at most U+0020."""
    return F.regexp_replace(col_of(c), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def is_missing(c: str | Column) -> Column:
    """True for null, empty or whitespace-only text."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def parse_number(c: str | Column, pattern: str = PLAIN_NUMBER, to: str = "double") -> Column:
    """Text to number when the stripped text is a plain decimal, else null.

    Checking the text against a pattern first keeps junk such as ``N/A``,
    ``$1,234`` or ``1d`` from being half-parsed by a cast.
    """
    s = strip_ws(c)
    return F.when(s.rlike(pattern), s.try_cast(to))


def parse_dollars(c: str | Column) -> Column:
    """``$1,234.50`` or a plain number as an exact decimal of whole cents; anything else becomes null."""
    text = strip_ws(c)
    grouped = text.rlike(r"^-?\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?$")
    return F.when(grouped, F.regexp_replace(text, "[$,]", "").try_cast("decimal(24,2)"))


def coerce_numeric(c: str | Column, to: str = "double") -> Column:
    """Text to number with junk becoming null; integers truncate (via double)."""
    s = strip_ws(col_of(c).cast("string"))
    as_double = F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("double"))
    if to in ("int", "integer", "bigint", "long", "smallint"):
        # Through double so that "2006.0" becomes 2006; the cast truncates.
        return F.when(~F.isnan(as_double), as_double.try_cast(to))
    return as_double.try_cast(to)


def exact_money(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """A double amount as an exact decimal (its shortest decimal form)."""
    return col_of(c).cast(f"decimal(24,{scale})")


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """Quantity x price computed exactly in decimal."""
    return col_of(quantity).cast("decimal(12,0)") * exact_money(price)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round a decimal with halves away from zero and return a double."""
    return F.round(col_of(c), digits).cast("double")


def exact_mean(total: str | Column, count: str | Column, digits: int) -> Column:
    """total / count in decimal, rounded half away from zero, as a double.

    The quotient is carried to 12 places before the final rounding, so the
    intermediate rounding cannot push a value across a half.
    """
    return F.round(
        col_of(total).cast("decimal(38,12)") / col_of(count).cast("decimal(20,0)"), digits
    ).cast("double")


def parse_date(
    c: str | Column,
    formats: Iterable[str] = ("M/d/yyyy", "yyyy-MM-dd"),
    strict: bool = False,
) -> Column:
    """Text to a date using the first format that reads the whole text.

    With ``strict`` a non-null text that no format reads raises an error,
    as a job without error handling would; otherwise it becomes null.
    """
    c = col_of(c)
    parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])
    if strict:
        return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable date: "), c))).otherwise(parsed)
    return parsed


def year_month(c: str | Column) -> Column:
    """Calendar month of a date or timestamp as ``yyyy-MM``."""
    return F.date_format(col_of(c), "yyyy-MM")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days from start to end, floored (two hours is 0 days)."""
    elapsed = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return F.floor(elapsed / F.lit(86_400_000_000)).cast("bigint")


def zero_pad(c: str | Column, width: int = 5) -> Column:
    """Left-pad with zeros to ``width`` without ever truncating.

    A zip code read through a float column arrives as ``50010.0``; one
    trailing ``.0`` is removed first.
    """
    s = F.regexp_replace(strip_ws(c), r"\.0$", "")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def clean_name(c: str | Column) -> Column:
    """Strip surrounding whitespace, then delete every ``;``."""
    return F.replace(strip_ws(c), F.lit(";"), F.lit(""))


def extract_title(c: str | Column) -> Column:
    """Title of a ``Surname, Title. Given names`` name; null without a comma."""
    before_dot = F.split_part(col_of(c), F.lit("."), F.lit(1))
    return F.when(F.instr(before_dot, ",") > 0, strip_ws(F.split_part(before_dot, F.lit(","), F.lit(2))))


def flag_not_in(c: str | Column, common: Iterable[str] = ("Mr", "Mrs", "Miss")) -> Column:
    """0 when the value is one of ``common`` (exact text), otherwise 1 (null included)."""
    c = col_of(c)
    return F.when(c.isin(list(common)), F.lit(0)).otherwise(F.lit(1))


def map_values(c: str | Column, mapping: Mapping) -> Column:
    """Recode through a small literal map; unknown keys become null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def polarity_label(c: str | Column) -> Column:
    """positive above 0, negative below 0, otherwise neutral."""
    c = col_of(c)
    return F.when(c > 0, F.lit("positive")).when(c < 0, F.lit("negative")).otherwise(F.lit("neutral"))


def threshold_label(c: str | Column, t: float = 0.5) -> Column:
    """1 if strictly above the threshold, otherwise 0."""
    return (col_of(c) > F.lit(t)).cast("int")


def scale_flatten(c: str | Column, divisor: float = 255.0) -> Column:
    """Flatten a 2-D array and divide every element."""
    return F.transform(F.flatten(col_of(c)), lambda x: x.cast("double") / F.lit(divisor))


def softmax(c: str | Column) -> Column:
    """Logits to probabilities (the maximum is subtracted first for stability)."""
    c = col_of(c)
    shifted = F.transform(c, lambda x: F.exp(x - F.array_max(c)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def argmax(c: str | Column) -> Column:
    """Zero-based position of the first maximum."""
    c = col_of(c)
    return (F.array_position(c, F.array_max(c)) - 1).cast("int")
