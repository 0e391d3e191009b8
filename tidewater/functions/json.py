"""Typed access to JSON text held in string columns.

Lines are parsed once into Spark's VARIANT type with ``try_parse_json``; the
helpers here read fields out of it with exact type rules, because a field that
merely *converts* to the wanted type (a number read as text, a boolean read as
1) must not count as valid where the data model asks for a string or an
integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names reported by ``schema_of_variant`` for integral JSON numbers.
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Text of a whole number: optional minus sign and digits only.
INTEGER_TEXT = r"^-?[0-9]+$"
# Layout of date-time strings written by the business database.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

MS_PER_DAY = 86_400_000
# First and last millisecond of the years 1 to 9999, the range of dates.
MIN_MS, MAX_MS = -62_135_596_800_000, 253_402_300_799_999


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null for blank or broken text, and for
    text that goes on after one value, which the parser alone would accept."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == F.lit(1)
    return F.when(alone, F.try_parse_json(text))


def with_parsed(df, text: str, into: str = "_v", fixed: bool = True):
    """Add the parsed ``text`` as column ``into``, computed once per row.

    The optimizer may copy a projected expression into every later one that uses
    it, and would parse a line again for each field.  It never copies the output
    of a generator, which costs a little more; ``fixed=False`` does without, for
    plans in which the column stays whole.  Of a repeated key the last value
    counts, which Spark allows by a setting of the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = parse(F.col(text))
    return df.select("*", (F.explode(F.array(parsed)) if fixed else parsed).alias(into))


def numbers_as_text(text: Column) -> Column:
    """JSON text with its numbers put in quotes, for :func:`texts_as_written`.

    Reading a number through any numeric type loses how it was written (12.50,
    long fractions).  Strings are matched whole, so that nothing inside one is
    taken for a number.  The control character that marks the quotes can't occur
    in valid JSON; one stays in front of each number.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    marked = F.regexp_replace(text, rf"({string})|(-?[0-9][0-9.eE+-]*)", "$1\u0001$2\u0002")
    marked = F.replace(marked, F.lit("\u0001\u0002"), F.lit(""))
    return F.replace(F.replace(marked, F.lit("\u0001"), F.lit('"\u0001')), F.lit("\u0002"), F.lit('"'))


def texts_as_written(text: Column, schema: str) -> Column:
    """JSON text read into ``schema``, where strings may stand for any value.

    Numbers come out as written, also those inside objects and arrays, which
    come out as JSON.  Apply :func:`as_written` to every text taken from it.
    """
    return F.from_json(numbers_as_text(text), schema, {"allowUnquotedControlChars": "true"})


def as_written(value: Column) -> Column:
    """A text of :func:`texts_as_written` without the marks of its numbers."""
    inside = F.regexp_replace(value, r'"\\u0001(-?[0-9][0-9.eE+-]*)"', "$1")
    return F.when(F.startswith(value, F.lit("\u0001")), F.substring(value, 2, 2**31 - 1)).otherwise(inside)


def looks_like_object(text: Column) -> Column:
    """True when the text starts, after JSON white space, with ``{``.

    Combined with a successful parse this identifies a JSON object without
    walking the whole value.
    """
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path, null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a VARIANT (``OBJECT<…>``, ``ARRAY<…>``, ``STRING``, ``BIGINT``,
    ``VOID`` for JSON null); SQL null when the value is absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(kind(v), F.lit("OBJECT")), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.startswith(kind(v), F.lit("ARRAY")), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


def is_absent(v: Column) -> Column:
    """Absent or JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def text(v: Column) -> Column:
    """The field's text: strings as they are, numbers and booleans as written,
    objects and arrays as JSON; null when absent or JSON null."""
    return F.try_variant_get(v, "$", "string")


def text_at(v: Column, path: str) -> Column:
    """:func:`text` of the field at a JSON path, read in one step."""
    return F.try_variant_get(v, path, "string")


def string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def integer(v: Column) -> Column:
    """The value read as a whole number: an integral JSON number, or a string of
    digits with an optional minus sign.  Anything else (``"x"``, ``12.5``,
    ``true``) is null."""
    return _integer(kind(v), v, F.try_variant_get(v, "$", "string"))


def _integer(k: Column, v: Column, s: Column) -> Column:
    return (
        F.when(k.isin(INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
        .when((k == F.lit("STRING")) & s.rlike(INTEGER_TEXT), s.try_cast("bigint"))
    )


def datetime_ms(s: Column) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` string read as UTC,
    whatever the session time zone; null when the text does not fit."""
    return F.when(
        s.rlike(DATETIME_TEXT),
        F.unix_millis(F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))),
    )


def datetime_utc(s: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` string read as a UTC timestamp."""
    return F.timestamp_millis(datetime_ms(s))


def epoch_ms(v: Column) -> Column:
    """A time field read as epoch milliseconds: an integer, a string of digits,
    or a ``yyyy-MM-dd HH:mm:ss`` string read as UTC."""
    k = kind(v)
    s = F.try_variant_get(v, "$", "string")
    return F.coalesce(_integer(k, v, s), F.when(k == F.lit("STRING"), datetime_ms(s)))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone;
    null outside the years 1 to 9999 (a time in nanoseconds, say)."""
    return F.when(ms.between(MIN_MS, MAX_MS), F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int")))


def timestamp(ms: Column) -> Column:
    """The timestamp of epoch milliseconds; null outside the years 1 to 9999."""
    return F.when(ms.between(MIN_MS, MAX_MS), F.timestamp_millis(ms))


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open window of ``size_ms`` holding ``ms``."""
    return F.floor(ms / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)


# ---------------------------------------------------------------------------
# Staged access.  A JSON line is parsed once into a column; fields and their
# type names are then projected once each, and typed values are read from
# those columns.  Writing every expression inline from the raw text instead
# would repeat the parse for every field.


def with_fields(df, v: str, paths: dict[str, str], untyped: tuple[str, ...] = ()):
    """Add one VARIANT column per ``name -> JSON path`` of column ``v``, and a
    ``<name>__k`` column with its type name (except for ``untyped`` names)."""
    out = df.select("*", *[field(F.col(v), p).alias(n) for n, p in paths.items()])
    return out.select("*", *[kind(F.col(n)).alias(f"{n}__k") for n in paths if n not in untyped])


def k_object(k: Column) -> Column:
    return F.coalesce(F.startswith(k, F.lit("OBJECT")), F.lit(False))


def k_array(k: Column) -> Column:
    return F.coalesce(F.startswith(k, F.lit("ARRAY")), F.lit(False))


def k_absent(k: Column) -> Column:
    """Absent (null type name) or JSON null (``VOID``)."""
    return k.isNull() | (k == F.lit("VOID"))


def k_string(v: Column, k: Column) -> Column:
    return F.when(k == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def k_integer(v: Column, k: Column) -> Column:
    return _integer(k, v, F.try_variant_get(v, "$", "string"))


def k_epoch_ms(v: Column, k: Column) -> Column:
    s = F.try_variant_get(v, "$", "string")
    return F.coalesce(_integer(k, v, s), F.when(k == F.lit("STRING"), datetime_ms(s)))
