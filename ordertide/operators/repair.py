"""Repair of rejected order messages whose faults are purely formal.

A payload is read anew after three corrections: an array of exactly one object stands for the object; a field whose name
differs from an order field only in the case of A-Z is taken for it, if the exact name is missing and no second
field could be meant; and a price or quantity sent as text that holds a JSON number counts as that number. Everything else
is judged as before, so a message with any other fault stays rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codec import CORRUPT_FIELD, WHITESPACE, clean_fields, is_one_value, parse_order, reject_reason
from ..schema import MESSAGE_ID, ORDER_FIELDS, ORDER_KEY

NUMBER_FIELDS = ("price", "quantity")
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def single_object(text: Column) -> Column:
    """The text of the only element of a JSON array, or the text itself."""
    elements = F.from_json(F.when(is_one_value(text), text), "array<string>", _STRICT)
    is_array = F.btrim(text, F.lit(WHITESPACE)).startswith("[")
    return F.when(is_array & (F.size(elements) == 1), elements[0]).otherwise(text)


def _name_of(field: str) -> Column:
    """The name under which an object (``_raw``: its keys and values) has an order field, NULL if it has none."""
    exact = F.exists("_raw", lambda e: e["key"] == field)
    alike = F.filter("_raw", lambda e: F.translate(e["key"], _UPPER, _LOWER) == field)
    return F.when(exact, F.lit(field)).when(F.size(alike) == 1, alike[0]["key"])


def _found(field: str) -> Column:
    """The value of a field as text, and whether it was sent as a string."""
    name = F.col(f"_names.{field}")
    raw, typed = (F.try_element_at(F.filter(c, lambda e: e["key"] == name), F.lit(-1))["value"] for c in ("_raw", "_typed"))
    return F.struct(raw.alias("value"), (F.schema_of_variant(typed) == "STRING").alias("quoted"))


def _field_text(field: str) -> Column:
    """``"field": value`` as JSON text, NULL if the object has no such field."""
    value, quoted = F.col(f"_found.{field}.value"), F.col(f"_found.{field}.quoted")
    text = F.when(value.isNull(), "null")
    if field in NUMBER_FIELDS:
        number = F.btrim(value, F.lit(WHITESPACE))
        text = text.when(quoted & number.rlike(JSON_NUMBER), number)
    listed = F.to_json(F.array(value))
    text = text.when(quoted, listed.substr(F.lit(2), F.length(listed) - 2)).otherwise(value)
    return F.when(F.col(f"_names.{field}").isNotNull(), F.concat(F.lit(f'"{field}":'), text))


def _once(value: Column) -> Column:
    """A value worked out a single time, however often later steps name it: the optimizer copies no generator."""
    return F.explode(F.array(value))


def repair_orders(rejects: DataFrame) -> DataFrame:
    """The repaired messages among ``rejects`` (topic, partition, offset, raw_value), decoded and cleaned."""
    one = rejects.select(*MESSAGE_ID, _once(single_object(F.col("raw_value"))).alias("_text"))
    whole = F.when(is_one_value(F.col("_text")), F.col("_text"))
    entries = one.select(*MESSAGE_ID, _once(whole).alias("_text")).where("_text is not null")
    for column, kind in (("_raw", "map<string,string>"), ("_typed", "map<string,variant>")):
        entries = entries.select("*", _once(F.map_entries(F.from_json("_text", kind, _STRICT))).alias(column))
    entries = entries.where("_raw is not null")
    for column, part in (("_names", _name_of), ("_found", _found)):
        entries = entries.select("*", _once(F.struct(*(part(f).alias(f) for f in ORDER_FIELDS))).alias(column))
    fields = F.concat_ws(",", *map(_field_text, ORDER_FIELDS))
    texts = entries.select(*MESSAGE_ID, _once(F.concat(F.lit("{"), fields, F.lit("}"))).alias("_text"))
    parsed = texts.select(*MESSAGE_ID, _once(parse_order(F.col("_text"))).alias("_order"))
    usable = reject_reason(F.col(f"_order.{CORRUPT_FIELD}").isNotNull(), F.col(f"_order.{ORDER_KEY}")).isNull()
    return clean_fields(parsed.where(usable).select(*MESSAGE_ID, *(F.col(f"_order.{f}").alias(f) for f in ORDER_FIELDS)))
