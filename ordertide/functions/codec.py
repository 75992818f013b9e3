"""Decoding and encoding of order payloads.

Decoding follows the declared schema strictly: a payload must be one JSON
object, field names match case-sensitively, ``price`` takes JSON numbers only,
``quantity`` JSON integers within int range, dates ``yyyy-MM-dd`` and
``updated_time`` either ``yyyy-MM-dd HH:mm:ss`` (UTC) or epoch seconds. A field
that fails conversion becomes NULL, the rest of the row is kept, and the row is
flagged corrupt. All of it runs inside Spark's JSON reader (``from_json``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import (
    DATE_FORMAT,
    ORDER_FIELDS,
    ORDER_SCHEMA,
    STRING_FIELDS,
    TIMESTAMP_FORMAT,
)

CORRUPT_FIELD = "_corrupt_record"

# White space removed by cleaning: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def json_read_options(time_zone: str = "UTC") -> dict[str, str]:
    """Options that make ``from_json`` apply the wire format strictly."""
    return {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_FIELD,
        "dateFormat": DATE_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": time_zone,
        "allowNonNumericNumbers": "false",
        "allowSingleQuotes": "false",
    }


def json_write_options(time_zone: str = "UTC", pretty: bool = False) -> dict[str, str]:
    """Options that make ``to_json`` write the wire format."""
    opts = {"dateFormat": DATE_FORMAT, "timestampFormat": TIMESTAMP_FORMAT, "timeZone": time_zone}
    if pretty:
        opts["pretty"] = "true"
    return opts


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes read as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def is_one_value(text: Column) -> Column:
    """Whether text is a single JSON value, with nothing but white space around it.

    The reader stops at the first bracket that closes the array. Only if that is the one added here does a further
    element count. Text without such a bracket need not be read for that.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & (~F.contains(text, F.lit("]")) | followed), F.lit(False))


def parse_order(text: Column, schema: T.StructType = ORDER_SCHEMA) -> Column:
    """Parse JSON text into a struct of ``schema`` plus the corrupt-record field.

    The JSON reader stops at the end of the first object, so text with more after
    it is made unreadable first.
    """
    whole = text.isNull() | is_one_value(text) | (F.btrim(text, F.lit(WHITESPACE)) == "")
    strict = F.when(whole, text).otherwise(F.concat(F.lit("?"), text))
    return F.from_json(strict, _with_corrupt(schema), json_read_options())


def decoding(keep: Sequence[str], schema: T.StructType = ORDER_SCHEMA, with_status: bool = False) -> tuple[list[Column | str], list[Column | str]]:
    """Columns of the two selections that decode messages, see :func:`decode_messages`. A stream builds them once for all its micro-batches."""
    text = payload_text("value")
    # A filter on a decoded field would be moved below the decoding and decode once more. What names its partition stays put.
    parsed = parse_order(F.when(F.spark_partition_id() >= 0, text), schema).alias("_order")
    extra = [text.alias("raw_value")] if with_status else []
    cols = [F.col(f"_order.{f.name}").alias(f.name) for f in schema.fields]
    if with_status:
        cols += [
            F.col(f"_order.{CORRUPT_FIELD}").isNotNull().alias("is_corrupt"),
            F.col("raw_value"),
        ]
    return [*keep, *extra, parsed], [*keep, *cols]


def decode_messages(
    messages: DataFrame,
    keep: tuple[str, ...] | list[str] = ("topic", "partition", "offset"),
    schema: T.StructType = ORDER_SCHEMA,
    with_status: bool = False,
) -> DataFrame:
    """Turn raw messages into typed order rows, one row out per message in.

    ``keep`` names envelope columns carried through. With ``with_status`` two
    more columns are added: ``is_corrupt`` (the payload is not one JSON object,
    or a present field failed conversion) and ``raw_value`` (the payload text).
    """
    parsed, fields = decoding(keep, schema, with_status)
    return messages.select(*parsed).select(*fields)


def trim_blank(col: Column | str) -> Column:
    """Strip leading and trailing white space; an empty result becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.btrim(c, F.lit(WHITESPACE)), F.lit(""))


def clean_fields(df: DataFrame, fields: list[str] = STRING_FIELDS) -> DataFrame:
    """Trim every string field and turn blanks into NULL; other columns unchanged."""
    return df.select(*[trim_blank(c).alias(c) if c in fields else F.col(c) for c in df.columns])


def reject_reason(is_corrupt: Column | str = "is_corrupt", order_id: Column | str = "order_id") -> Column:
    """``'corrupt'``, ``'missing_key'`` or NULL for a decoded message."""
    corrupt = F.col(is_corrupt) if isinstance(is_corrupt, str) else is_corrupt
    return F.when(corrupt, F.lit("corrupt")).when(trim_blank(order_id).isNull(), F.lit("missing_key"))


def encode_order(fields: list[str] = ORDER_FIELDS, pretty: bool = False, time_zone: str = "UTC") -> Column:
    """One JSON object holding ``fields`` in the wire format (NULL fields left out)."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), json_write_options(time_zone, pretty))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)
