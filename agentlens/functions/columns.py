"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_MINUTE = 60_000_000

# White space as Python's str.strip() knows it.
_WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
       "\u2028\u2029\u202f\u205f\u3000")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """``yyyyMM`` of a timestamp's UTC day."""
    day = utc_day(ts)
    return F.format_string("%04d%02d", F.year(day), F.month(day))


def utc_minute(ts: str | Column) -> Column:
    """Whole minutes since the epoch: an integer bucket for one-minute chunks."""
    return F.floor(F.unix_micros(col(ts)) / _MICROS_PER_MINUTE)


def to_millis(ts: str | Column) -> Column:
    """Cut a timestamp to whole milliseconds."""
    return F.timestamp_millis(F.floor(F.unix_micros(col(ts)) / 1000))


def elapsed_ms(start: str | Column, end: str | Column) -> Column:
    """Milliseconds from ``start`` to ``end`` as a double."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1000.0)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, newlines included (unlike ``trim``)."""
    return F.btrim(col(c), F.lit(_WS))


def uuid_from(*parts: str | Column) -> Column:
    """A stable UUID-shaped id: the MD5 of the parts, cut as 8-4-4-4-12."""
    h = F.md5(F.concat_ws("\u001f", *[F.coalesce(col(p).cast("string"), F.lit("\u0000")) for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12))


def strict_json(text: str | Column) -> Column:
    """Parse text as exactly one JSON value, as a variant; null when invalid.

    ``try_parse_json`` alone accepts trailing text after the first value. Inside an array whose
    second element is the text's own hash, further values move the hash on, and text that closes
    the array early leaves it out, as no text holds its own hash by chance. The parsed array is
    bound to a lambda's variable, so the text is parsed once.
    """
    mark = F.xxhash64(col(text))
    pair = F.try_parse_json(F.concat(F.lit("["), col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    return F.transform(F.array(F.struct(pair.alias("pair"), mark.alias("mark"))), lambda w: F.when(
        F.try_variant_get(w["pair"], "$[1]", "bigint") == w["mark"], F.try_variant_get(w["pair"], "$[0]", "variant")))[0]


def with_strict_json(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add column ``out``: ``text`` parsed as exactly one JSON value.

    The optimizer copies a column's expression into every filter that uses it, but not past ``explode``. So the text
    is parsed once per row, however many filters follow."""
    return df.select("*", F.explode(F.array(strict_json(text))).alias(out))


def variant_kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT, ARRAY, STRING, BOOLEAN, NULL or a number type."""
    s = F.schema_of_variant(v)
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.when(s.startswith("OBJECT"), "OBJECT")
        .when(s.startswith("ARRAY"), "ARRAY")
        .when(s == "VOID", "NULL")
        .otherwise(s))


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_field(v: Column, field: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{field}", type_)


def json_field_text(v: Column, field: str) -> Column:
    """A field's value as JSON text; null when absent or JSON null."""
    sub = F.variant_get(v, f"$.{field}", "variant")
    return F.when(sub.isNotNull() & ~F.is_variant_null(sub), F.to_json(sub))


def json_truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: null, false, 0, '' and empty containers are false."""
    kind = variant_kind(v)
    return (
        F.when(v.isNull() | (kind == "NULL"), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(kind == "OBJECT", F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0)
        .when(kind == "ARRAY", F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .otherwise(F.try_variant_get(v, "$", "double") != 0)
    )


def json_array_size(v: Column, field: str) -> Column:
    return F.size(F.try_variant_get(v, f"$.{field}", "array<variant>"))


def money(c: Column, scale: int = 8) -> Column:
    """Round half up to ``scale`` places as a decimal(18, scale)."""
    return F.round(c.cast(f"decimal(38,{max(scale + 10, 18)})"), scale).cast(f"decimal(18,{scale})")


def arrival_first_key() -> Column:
    """Orders copies of one event: earliest arrival first, unknown arrival last."""
    return F.struct(F.col("server_received_at").isNull().alias("late"),
                    F.col("server_received_at").alias("arrival"))
