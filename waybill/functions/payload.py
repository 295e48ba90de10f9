"""Extract typed values from event payloads without coercing between strings and numbers.

Numeric fields are parsed as variants, whose JSON form keeps the quotes if the value was a string.
String fields are parsed as strings, which is several times cheaper but accepts any JSON type, so the
rare value that looks like a non-string is reparsed to check its original type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from waybill.functions.json_text import (
    is_json_string_sql,
    with_json_values,
    nan_to_null_sql,
)
from waybill.functions.times import parse_time_sql
from waybill.schemas import INTEGER, MONEY, PAYLOAD, STRING, TIMESTAMP, Schema

_NON_STRING_PATTERN = r"\A(?:[-\d{\[]|true\z|false\z)"


def payload_fields(keys: Iterable[str], types: Schema = PAYLOAD) -> Schema:
    """Return the schema that :func:`with_json_values` must parse for this module's SQL expressions."""
    return {
        key: "variant" if types[key] in (MONEY, INTEGER) else STRING for key in keys
    }


def _number_sql(key: str, data_type: str = "double") -> str:
    return f"try_cast(to_json(doc.{key}) AS {data_type})"


def _typed_value_sql(key: str, data_type: str) -> str:
    is_string = f"doc.{key} NOT RLIKE r'{_NON_STRING_PATTERN}' OR {is_json_string_sql('payload_json', key)}"
    return {
        STRING: f"if(doc.{key} IS NOT NULL AND ({is_string}), doc.{key}, NULL)",
        TIMESTAMP: parse_time_sql(f"doc.{key}"),
        MONEY: _number_sql(key, MONEY),
        INTEGER: f"if({_number_sql(key)} % 1 = 0, try_cast({_number_sql(key)} AS int), NULL)",
    }[data_type]


def payload_values_sql(keys: Iterable[str], types: Schema = PAYLOAD) -> dict[str, str]:
    """Map each key to SQL for its typed value, which is null if missing or of the wrong type."""
    return {key: _typed_value_sql(key, types[key]) for key in keys}


def is_ill_typed_sql(key: str) -> str:
    """Return SQL that checks whether a money, integer or timestamp field has a non-null value of the wrong type."""
    if PAYLOAD[key] == TIMESTAMP:
        return f"(doc.{key} IS NOT NULL AND {_typed_value_sql(key, TIMESTAMP)} IS NULL)"
    is_valid = {
        MONEY: f"{_number_sql(key)} IS NOT NULL",
        INTEGER: f"{_number_sql(key)} % 1 <=> 0",
    }[PAYLOAD[key]]
    # An object with duplicate keys is not a valid variant, so it parses as if the field were missing.
    as_string = f"from_json({nan_to_null_sql('payload_json')}, '{key} string').{key}"
    is_unparseable = f"locate('{{', payload_json, 2) > 0 AND {as_string} IS NOT NULL"
    return f"if(doc.{key} IS NULL, {is_unparseable}, NOT is_variant_null(doc.{key}) AND NOT ({is_valid}))"


def with_payload_values(
    events: DataFrame, *keys: str, types: Schema = PAYLOAD
) -> DataFrame:
    """Add one column per payload key, null if the payload is malformed or the value has the wrong type."""
    if not keys:
        return events
    return with_json_values(
        events,
        "payload_json",
        payload_fields(keys, types),
        payload_values_sql(keys, types),
    )
