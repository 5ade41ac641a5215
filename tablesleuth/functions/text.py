"""Column expressions that read messy text the same way everywhere.

Every function here returns a Spark ``Column`` built from built-in
functions only, so it runs inside whole-stage code generation and never
calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Unicode defines it (Java's Unicode-aware \s plus the
# information separators that Python's str.strip also removes).
_WS = r"[\s\x{1c}-\x{1f}]"
_TRIM_RE = r"(?U)^" + _WS + r"+|" + _WS + r"+$"

# Words that stand for a missing value in exported text.
NULL_WORDS_KEY = ("null", "none", "nan", "na")
NULL_WORDS_CSV = ("null", "none", "nan", "na", "n/a")

# A signed decimal number with optional exponent.
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL_RE = r"(?i)^[+-]?(nan|inf|infinity)$"

# ISO date, optional time with optional fraction and zone.
_ISO_RE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
# The same without zone: no other form or number reads like this.
_NAIVE_ISO_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?$"
_SLASH_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def utrim(c: Column) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only drops blanks)."""
    return F.regexp_replace(c, _TRIM_RE, "")


def parse_number(text: Column) -> Column:
    """Read text as a double: decimal with optional exponent, nan, inf, infinity.

    Thousands separators, currency signs and words give NULL.
    """
    t = utrim(text)
    low = F.lower(t)
    special = (
        F.when(low.rlike(r"nan$"), F.lit(float("nan")))
        .when(low.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(t.rlike(_SPECIAL_RE), special)
        .when(t.rlike(_DECIMAL_RE), t.try_cast(T.DoubleType()))
        .otherwise(F.lit(None).cast(T.DoubleType()))
    )


def looks_numeric(text: Column, trimmed: bool = False) -> Column:
    """True when the trimmed text, with every ',' removed, reads as a number."""
    t = F.regexp_replace(text if trimmed else utrim(text), ",", "")
    return t.rlike(_DECIMAL_RE) | t.rlike(_SPECIAL_RE)


_ZONE_RE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def _iso_timestamp(t: Column) -> Column:
    """ISO text validated by one pattern, read by Spark's cast, then shifted by
    its zone offset (the cast itself ignores zones for values without zone)."""
    zone = F.regexp_extract(t, _ZONE_RE, 1)
    naive = F.regexp_replace(t, _ZONE_RE, "")
    ts = naive.try_cast(T.TimestampNTZType())
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_min = sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    return (
        F.when(~t.rlike(_ISO_RE), F.lit(None).cast(T.TimestampNTZType()))
        .when((zone == "") | (zone == "Z"), ts)
        .otherwise(F.timestamp_add("MINUTE", -offset_min, ts))
    )


def _date_ts(y: Column, m: Column, d: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y.cast("int"), m.cast("int"), d.cast("int"), zero, zero, zero.cast("decimal(8,6)")
    )


def _slash_timestamp(t: Column) -> Column:
    a = F.regexp_extract(t, _SLASH_RE, 1)
    b = F.regexp_extract(t, _SLASH_RE, 2)
    y = F.regexp_extract(t, _SLASH_RE, 3)
    dmy = _date_ts(y, b, a)
    mdy = _date_ts(y, a, b)
    return F.when(t.rlike(_SLASH_RE), F.coalesce(dmy, mdy))


def parse_datetime_trimmed(t: Column) -> Column:
    """:func:`parse_datetime` for text that is already trimmed."""
    return F.coalesce(_iso_timestamp(t), _slash_timestamp(t))


def parse_datetime(text: Column) -> Column:
    """Parse text timestamps into UTC wall time without zone; NULL when no form fits.

    Accepted: ``YYYY-MM-DD`` optionally followed by blank or ``T`` and
    ``HH:MM[:SS[.ffffff]]`` with an optional ``Z`` or ``+HH:MM`` offset (the
    value is then converted to UTC), and ``DD/MM/YYYY`` falling back to
    ``MM/DD/YYYY`` when the first reading is not a valid date.
    """
    t = utrim(text)
    return F.coalesce(_iso_timestamp(t), _slash_timestamp(t))


def to_timestamp_value(c: Column, dtype: T.DataType) -> Column | None:
    """Timestamp view of a column: timestamps as they are, text parsed, else None."""
    if isinstance(dtype, (T.TimestampNTZType,)):
        return c
    if isinstance(dtype, T.TimestampType):
        return c.cast(T.TimestampNTZType())
    if isinstance(dtype, T.DateType):
        return c.cast(T.TimestampNTZType())
    if isinstance(dtype, T.StringType):
        return parse_datetime(c)
    return None


def timestamp_text(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when the fraction is not zero."""
    frac = F.date_format(c, "SSSSSS")
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def string_form(c: Column, dtype: T.DataType) -> Column:
    """The text a value reads as: integers as digits, doubles as Spark prints
    them (with -0.0 folded into 0.0 so typed equality is kept), timestamps as
    ``YYYY-MM-DD HH:MM:SS[.ffffff]``, nested values as JSON."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(c)
    if isinstance(dtype, (T.ArrayType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.MapType):
        return F.to_json(F.array_sort(F.map_entries(c)))
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


BOOLEAN_WORDS = ("true", "false", "yes", "no", "0", "1")
# First characters of all texts that read as a boolean, number or date; commas in numbers are passed over.
_CLASS_STARTS = "0123456789+-.,tTfFyYnNiI"


def value_class(text: Column) -> Column:
    """boolean / numeric / datetime / text class of a non-null string form."""
    return value_class_trimmed(utrim(text))


def value_class_trimmed(t: Column) -> Column:
    """:func:`value_class` for text that is already trimmed."""
    return (
        F.when(~F.substring(t, 1, 1).isin(*_CLASS_STARTS), F.lit("text"))
        .when(F.lower(t).isin(*BOOLEAN_WORDS), F.lit("boolean"))
        .when(t.rlike(_NAIVE_ISO_RE), F.when(t.try_cast(T.TimestampNTZType()).isNotNull(), F.lit("datetime")).otherwise(F.lit("text")))
        .when(looks_numeric(t, trimmed=True), F.lit("numeric"))
        .when(t.rlike(r"^[0-9]{1,4}[-/]") & parse_datetime_trimmed(t).isNotNull(), F.lit("datetime"))
        .otherwise(F.lit("text"))
    )


_INTEGRAL_TEXT_RE = r"^-?[0-9]+\.0+$"


def key_text(c: Column, dtype: T.DataType) -> Column:
    """Comparable key text of a value, NULL when the value carries no key.

    Integers give their digits; finite floats without a fraction give their
    integer digits, other floats their shortest decimal text; text is trimmed,
    null words give NULL, and ``12.0``-style text loses its zero fraction.
    """
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        if isinstance(dtype, T.DecimalType) and dtype.scale > 0:
            d = c.cast("double")
            return key_text(d, T.DoubleType())
        return c.cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        finite = ~F.isnan(d) & (F.abs(d) != float("inf"))
        integral = finite & (d == F.floor(d))
        return (
            F.when(c.isNull() | F.isnan(d), F.lit(None).cast("string"))
            .when(integral, F.format_string("%.0f", d))
            .when(d == float("inf"), F.lit("inf"))
            .when(d == float("-inf"), F.lit("-inf"))
            .otherwise(d.cast("string"))
        )
    t = utrim(string_form(c, dtype))
    return (
        F.when(t.isNull() | (t == "") | F.lower(t).isin(*NULL_WORDS_KEY), F.lit(None).cast("string"))
        .when(t.rlike(_INTEGRAL_TEXT_RE), F.regexp_replace(t, r"\.0+$", ""))
        .otherwise(t)
    )


def finite_or_null(c: Column) -> Column:
    """NaN and +/-Infinity become NULL."""
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast(T.DoubleType())).otherwise(c)


def is_integral_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
