"""Encoding and decoding of the wire format: one event per message, as a UTF-8 JSON object."""

import operator
import secrets
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from shoptrail.schemas import EVENT_FIELDS, WIRE_EVENT_SCHEMA

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)\z"
# Spark parses the common format natively. The ISO pattern also accepts omitted seconds or
# separators, and a decimal comma.
_COMMON_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?{_UTC_OFFSET_PATTERN}"
)
_ISO_TIMESTAMP_PATTERN = rf"\A(\d{{4}})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?{_UTC_OFFSET_PATTERN}"
# Random sentinel that producers cannot predict, so no payload can spoof it.
_MARKER = f"m{secrets.token_hex(8)}"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Captures the next number outside a JSON string, along with the text preceding it.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-])*+)([-\d][-+.\deE]*)'
# Matches decoded numbers, arrays and objects, where the parser may have reformatted a number.
_REFORMATTED_VALUE_PATTERN = r"(?s)\A(?:-?\d+\.\d+(?:E-?\d+)?|[\[{].*)\z"


def encode_event() -> Column:
    """Serialize the event columns as a JSON payload. ``event_time`` may be string or timestamp."""
    return F.to_json(F.struct(*EVENT_FIELDS), _WRITE_OPTIONS).cast("binary")


def message_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def tag_json_strings() -> Column:
    """Prefix every string and key in the payload with ``s`` to distinguish ``"7"`` from ``7``."""
    return F.regexp_replace(message_text(), _JSON_STRING_PATTERN, '"s$1"')


def with_json_object(
    df: DataFrame, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``text`` into a ``body`` struct or map, null unless it is exactly one JSON object.

    On its own, from_json ignores trailing content and returns a struct of nulls for malformed
    input, just as it does for ``{}``. To detect both cases, the text is wrapped in an array ending
    in a sentinel, which is the second and last element only after exactly one complete value.
    """
    elements = F.col("elements")
    body = F.get(elements, 0)
    if isinstance(schema, StructType):
        schema = StructType([*schema]).add(_MARKER, "string")
        body = body.dropFields(_MARKER)
    envelope = F.concat(F.lit("["), text, F.lit(f',{{"{_MARKER}":""}}]'))
    parsed = F.from_json(envelope, ArrayType(schema), _STRICT_JSON_OPTIONS).alias(
        "elements"
    )
    is_complete = (F.size(elements) == 2) & F.get(elements, 1)[_MARKER].isNotNull()
    return (
        df.select("*", _expand_struct_once(F.struct(parsed)))
        .withColumn("body", F.when(is_complete, body))
        .drop("elements")
    )


def _expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct with a generator so predicate pushdown cannot re-evaluate it."""
    return F.inline(F.array(struct))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in Z or a UTC offset. Return null for anything else."""
    expanded = F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$70$8")
    zero_filled = F.regexp_replace(expanded, ":(?=[:.])", ":00")
    normalized = F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), zero_filled
    )
    return normalized.try_cast("timestamp")


def _restore_number_format(name: str, quoted_json: Column) -> Column:
    """Restore a string field's original number formatting, e.g. 1e3 that was parsed as 1000.0.

    Only these rare values are re-parsed, from ``quoted_json``: the payload with its numbers quoted.
    """
    decoded = F.col(f"body.{name}")
    original = F.regexp_replace(
        F.get_json_object(quoted_json, f"$.{name}"), f'"?{_MARKER}([^"]*)"?', "$1"
    )
    return F.when(
        decoded.contains(".") & decoded.rlike(_REFORMATTED_VALUE_PATTERN), original
    ).otherwise(decoded)


def with_parsed_body(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add ``body``, a struct of the requested payload fields, or null for a malformed message."""
    schema = StructType([WIRE_EVENT_SCHEMA[name] for name in fields])
    return with_json_object(records, message_text(), schema)


def event_columns(fields: Sequence[str] = EVENT_FIELDS) -> list[Column]:
    """Return typed event columns from the ``body`` struct added by `with_parsed_body`."""
    typed_columns = {
        "event_time": parse_iso_timestamp(F.col("body.event_time")),
        "price": F.col("body.price"),
    }
    quoted_json = F.regexp_replace(
        F.col("msg_value").cast("string"), _NEXT_NUMBER_PATTERN, f'$1"{_MARKER}$2"'
    )
    return [
        (
            typed_columns[name]
            if name in typed_columns
            else _restore_number_format(name, quoted_json)
        ).alias(name)
        for name in fields
    ]


def decode_events(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode topic records, batch or streaming, into exactly one event row each.

    A malformed message yields a row of nulls; an unparseable time or price nulls only that column.
    Only ``fields`` are materialized, and the record columns in ``keep`` are passed through.
    """
    return with_parsed_body(records, fields).select(
        *keep, _expand_struct_once(F.struct(*event_columns(fields)))
    )


def may_contain_keywords(*keywords: str) -> Column:
    """False only where the payload cannot contain any of the ASCII keywords, even escaped.

    A substring search is much cheaper than JSON parsing, so jobs that need a rare event type use
    this as a prefilter, then decode the remaining messages and apply the exact filter.
    """
    text = F.col("msg_value").cast("string")
    return reduce(
        operator.or_, (text.contains(keyword) for keyword in (*keywords, "\\u00"))
    )
