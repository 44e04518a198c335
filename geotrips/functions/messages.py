"""Encoding and decoding of position messages, and event-time parsing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrips import schemas

# Text layout of event times on the wire.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Field that ends a wrapped payload; it holds a hash of the payload, so no payload can end the wrapping itself.
_END = "_end"
_KEY = r'(?<!\\)"({})"(\s*:\s*)'
_NUMBER = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])"
_QUOTED_NUMBER = r'"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"'
#: A short quoted text, which the parser might take for NaN or an infinity.
_SHORT_TEXT = r'"(?:[^"\\\p{Cntrl}]|\\u[0-9a-fA-F]{4}){3,9}"'


def payload_text(value: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text, invalid byte sequences replaced."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def _parsed(value: str | Column, fields: list[T.StructField], body: Callable[[Column], Column], prepare: Callable[[Column], Column]) -> Column:
    """``body`` of the payload's struct if the payload is exactly one JSON object, else null.

    The payload is parsed once, as the first element of an array whose second one ends it:
    anything else in the payload, such as text after the object, breaks the array or adds to it.
    """
    text = payload_text(value)
    end = F.hex(F.xxhash64(text))
    wrapped = F.concat(F.lit("["), prepare(text), F.lit(f',{{"{_END}":"'), end, F.lit('"}]'))
    schema = T.ArrayType(T.StructType([*fields, T.StructField(_END, T.StringType())]))
    parts = F.from_json(wrapped, schema, {"allowSingleQuotes": "false"})
    whole = F.transform(
        F.array(parts), lambda p: F.when((F.size(p) == 2) & (F.get(p, 1)[_END] == end) & F.get(p, 0).isNotNull(), body(F.get(p, 0)))
    )
    return whole[0]


def _typed_as_sent(text: Column) -> Column:
    """Quote numbers in the text fields, which keeps them as written, and drop texts from the measures."""
    text = F.regexp_replace(text, _KEY.format("vehicle_id|event_time") + _NUMBER, '"$1"$2"$3"')
    return F.regexp_replace(text, _KEY.format("|".join(schemas.MEASURE_FIELDS)) + _SHORT_TEXT, '"$1"$2null')


def decode_payload(value: str | Column = "value") -> Column:
    """Struct of the ten message fields; fields that do not parse are null.

    Keys are case-sensitive and unknown keys are ignored. A payload that is not exactly
    one JSON object gives a null struct.
    """
    fields = schemas.MESSAGE.fields
    return _parsed(value, fields, lambda p: F.struct(*[p[f.name].alias(f.name) for f in fields]), _typed_as_sent)


def repair_payload(value: str | Column = "value") -> Column:
    """Payload text with known sender faults repaired, for :func:`decode_payload`.

    An array of one object counts as that object, keys match the field names in any ASCII
    letter case, and a quoted number in a numeric field counts as that number. Null if several
    keys then stand for one field, since none of them can be preferred.
    """
    text = F.regexp_replace(payload_text(value), r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", "$1")
    for name in schemas.MESSAGE_FIELDS:
        text = F.regexp_replace(text, "(?i)" + _KEY.format(name), f'"{name}"$2')
    numeric = "|".join(f.name for f in schemas.MESSAGE.fields if not isinstance(f.dataType, T.StringType))
    text = F.regexp_replace(text, _KEY.format(numeric) + _QUOTED_NUMBER, '"$1"$2$3')
    keys = F.map_keys(F.from_json(text, T.MapType(T.StringType(), T.StringType()), {"allowSingleQuotes": "false"}))
    fields = F.filter(keys, lambda key: key.isin(schemas.MESSAGE_FIELDS))
    return F.when(F.size(fields) == F.size(F.array_distinct(fields)), text)


def decode_messages(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Flatten decoded payloads into the ten typed message fields (event_time stays text).

    The parsed struct is flattened by a generator (``inline`` of a one-element
    array): filters on the fields, such as silver's checks, cannot be pushed
    below it, so each payload is parsed once instead of once per field a
    predicate references. A payload that does not parse still gives one row
    of nulls.
    """
    keep = keep or []
    return df.select(*keep, F.inline(F.array(decode_payload(value))))


def is_json_object(value: str | Column = "value") -> Column:
    """True when the payload is exactly one JSON object, whatever fields it holds; null or false otherwise."""
    return _parsed(value, [], lambda p: F.lit(True), lambda text: text)


def parse_event_time(text: str | Column) -> Column:
    """Event time text as a UTC instant, or null when it does not parse.

    Accepts ``yyyy-MM-dd HH:mm:ss`` (UTC), ISO 8601 with an offset (seconds and their fraction
    may be missing), and a bare date (UTC midnight), with nothing around them. Never fails,
    whatever the ANSI setting.
    """
    text = F.col(text) if isinstance(text, str) else text
    full = (
        F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"),
            F.translate(F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00"), ",", "."),
        )
    )
    return full.try_cast("timestamp")


def format_event_time(ts: str | Column) -> Column:
    """An instant as wire text ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC in all jobs)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, WIRE_TIME_FORMAT)


def encode_payload(*fields: Column) -> Column:
    """UTF-8 JSON object bytes of the message fields, keys in wire order, nulls kept.

    Non-finite doubles are written as the bare literals NaN, Infinity and
    -Infinity that the decoder reads back.
    """
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    numeric_keys = "|".join(schemas.MEASURE_FIELDS)
    text = F.regexp_replace(text, f'"({numeric_keys})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return F.encode(text, "UTF-8")


def encode_messages(df: DataFrame) -> DataFrame:
    """Typed position rows (event_time an instant or text) as ``value`` payloads."""
    fields = []
    for f in schemas.MESSAGE.fields:
        c = F.col(f.name)
        if f.name == "event_time" and dict(df.dtypes)["event_time"] != "string":
            c = format_event_time(c)
        fields.append(c.cast(f.dataType).alias(f.name))
    return df.select(encode_payload(*fields).alias("value"))


def with_event_parts(df: DataFrame, text_col: str = "event_time") -> DataFrame:
    """Replace event time text by its instant and add the UTC ``event_date``."""
    from geotrips.functions.timeparts import utc_date

    return df.withColumn(text_col, parse_event_time(text_col)).withColumn("event_date", utc_date(text_col))
