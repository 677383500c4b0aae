"""Wire format: decoding JSON payloads and encoding rows as messages.

Decoding follows Spark's PERMISSIVE ``from_json``: each payload gives exactly
one row; a field that is absent, null, of the wrong JSON type or out of range is
NULL while the other fields survive; a payload that is not one JSON object gives
an all-NULL row.  Two refinements make the result exact:

* event times are matched against ISO-8601 text before parsing, so JSON numbers
  (epoch seconds), dates without a time and free text are NULL;
* numbers that only exist outside standard JSON (``"NaN"``, ``"Infinity"`` or a
  literal too large for a double) are NULL rather than special values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake.functions.time import parse_iso_timestamp

# Options that make `to_json` lossless for feed rows: microsecond UTC times
# without an offset, and NULL written as null instead of being dropped.
ENCODE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text (NULL stays NULL)."""
    return value.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object; never NULL.

    Uses the same parser as decoding, so control bytes, cut-off text, arrays,
    ``null``, plain text and anything after the object are all rejected.
    """
    return F.coalesce(parse_object(text, T.MapType(T.StringType(), T.StringType())).isNotNull(), F.lit(False))


def parse_object(text: Column, schema: T.StructType | T.MapType) -> Column:
    """The text parsed as one JSON object, or NULL if it is anything else.

    ``from_json`` stops at the end of the first value and ignores what follows.
    So the text is read as the first of two list elements, and the second must
    give back the text's hash.  Text that ends the list early, adds elements or
    breaks off cannot bring that about.
    """
    end = "__end"
    guarded = schema
    if isinstance(schema, T.StructType):
        guarded = T.StructType([*schema.fields, T.StructField(end, T.StringType(), True)])
    digest = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{end}":"'), digest, F.lit('"}]')), T.ArrayType(guarded))
    return F.element_at(F.transform(F.array(parsed), lambda p: F.when(
        (F.size(p) == 2) & (F.get(p, F.lit(1)).getItem(end).cast("string") == digest), F.get(p, F.lit(0)))), 1)


def wire_schema(schema: T.StructType) -> T.StructType:
    """The schema handed to ``from_json``: event times are read as text first."""
    fields = []
    for f in schema.fields:
        dtype = T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType
        fields.append(T.StructField(f.name, dtype, True))
    return T.StructType(fields)


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def typed_field(parsed: Column, field: T.StructField, time_zone: str) -> Column:
    """Turn one field of the ``from_json`` result into its declared type."""
    raw = parsed.getField(field.name)
    dtype = field.dataType
    if isinstance(dtype, T.TimestampType):
        return parse_iso_timestamp(raw, time_zone)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _finite(raw)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.DoubleType, T.FloatType)):
        return F.when(F.forall(raw, lambda x: x.isNull() | (~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))), raw)
    return raw


def decode_select(
    df: DataFrame,
    text: Column,
    schema: T.StructType,
    time_zone: str = "UTC",
    keep: tuple | list = (),
    keep_raw: bool = False,
    object_flag: str | None = None,
) -> DataFrame:
    """Select ``keep`` columns, then the fields of ``schema`` decoded from ``text``.

    The payload is parsed once into a struct and the typed fields are read from
    that struct.  Inlining ``from_json`` into every field would make the
    optimizer prune it per field and parse each payload once per field, and a
    later filter on a decoded field would be pushed below a plain projection
    and parse again; the struct therefore comes out of a one-row generator
    (``inline``), which neither rule looks through.  ``keep`` holds column
    names or named expressions of ``df``; ``keep_raw`` appends ``raw``, the
    text itself, and ``object_flag`` names a column that tells whether the text
    is one JSON object at all.
    """
    kept = [F.col(c) if isinstance(c, str) else c for c in keep]
    extra = [text.alias("raw")] if keep_raw else []
    parsed_once = F.inline(F.array(F.struct(parse_object(text, wire_schema(schema)).alias("__parsed"))))
    step = df.select(*kept, *extra, parsed_once)
    kept_names = step.columns[:len(kept)]
    parsed = F.col("__parsed")
    fields = [typed_field(parsed, f, time_zone).cast(f.dataType).alias(f.name) for f in schema.fields]
    flag = [parsed.isNotNull().alias(object_flag)] if object_flag else []
    return step.select(*[F.col(n) for n in kept_names], *fields, *([F.col("raw")] if keep_raw else []), *flag)


def decode_json(
    messages: DataFrame,
    schema: T.StructType,
    time_zone: str = "UTC",
    keep_raw: bool = False,
    keep: tuple[str, ...] | list[str] = (),
    value_col: str = "value",
) -> DataFrame:
    """Decode message payloads against ``schema``: one output row per message.

    ``keep`` names message columns (topic, partition, offset, ...) to carry
    through; ``keep_raw`` adds ``raw``, the payload as text.  Case matters in
    JSON names, so a ``FuelType`` key never fills ``fuelType``.  Each payload
    is parsed once.
    """
    return decode_select(messages, payload_text(F.col(value_col)), schema, time_zone, keep, keep_raw)


def encode_json(df: DataFrame, columns: list[str] | None = None, time_zone: str = "UTC") -> Column:
    """A JSON object holding ``columns`` (default: all) in order, as text."""
    names = columns if columns is not None else df.columns
    return F.to_json(F.struct(*[F.col(c) for c in names]), {**ENCODE_OPTIONS, "timeZone": time_zone})


def encode_messages(df: DataFrame, topic: str, key: str = "id", time_zone: str = "UTC") -> DataFrame:
    """Turn rows into messages: ``topic``, ``key`` (the id as UTF-8) and a JSON ``value``.

    Every column of the row is written under its name, NULL as ``null`` and
    times as microsecond UTC text, so decoding the value gives the row back.
    """
    value = encode_json(df, df.columns, time_zone)
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
