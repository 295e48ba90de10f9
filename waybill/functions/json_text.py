"""JSON serialization and strict JSON object parsing.

Spark's JSON functions are lenient: they accept single quotes and ignore trailing content after
the first value. An event is only valid if it is exactly one complete JSON object, so the input is
parsed as the first element of an array that must end with a sentinel holding the input's hash.
An unquoted ``NaN``, which some producers emit for missing values, is parsed as null. For duplicate
keys, the last value is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import TIME_FORMAT
from waybill.schemas import Schema, to_ddl

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_END_SENTINEL = "_end_of_text"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_UP_TO_BARE_NAN = rf'\G((?:[^"N]++|"{_STRING_BODY}")*+)NaN'


def to_json_text(expr: str) -> Column:
    """Serialize a struct or array to JSON, with nulls kept, non-ASCII unescaped and timestamps truncated to seconds."""
    return F.to_json(
        F.expr(expr), {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}
    )


def json_object(columns: Iterable[str]) -> Column:
    """Serialize the columns as a single JSON object."""
    return to_json_text(f"struct({', '.join(columns)})")


def nan_to_null_sql(text: str) -> str:
    """Return SQL that replaces every unquoted ``NaN`` in a JSON string with null."""
    return f"if(contains({text}, 'NaN'), regexp_replace({text}, r'{_UP_TO_BARE_NAN}', '$1null'), {text})"


def _parse_object_sql(text: str, object_type: str) -> str:
    """Return SQL for a one-element array holding the parsed object, or null unless the text is one complete object."""
    sentinel = f"CAST(xxhash64({text}) AS string)"
    wrapped = f"""concat('[', {nan_to_null_sql(text)}, ',{{"{_END_SENTINEL}":"', {sentinel}, '"}}]')"""
    parsed = f"from_json({wrapped}, 'array<{object_type}>', {_STRICT_JSON_OPTIONS})"
    is_single_object = f"size(pair) = 2 AND get(pair, 1).{_END_SENTINEL} = {sentinel}"
    return f"transform(array({parsed}), pair -> if({is_single_object}, get(pair, 0), NULL))"


def with_json_values(
    df: DataFrame, text: str, fields: Schema, column_exprs: Mapping[str, str]
) -> DataFrame:
    """Add columns derived from a JSON object's fields. All are null unless the text is one complete object.

    ``column_exprs`` maps each new column to a SQL expression that references ``fields`` as ``doc.<name>``.
    A generator produces the columns so that the JSON is parsed once. Catalyst would inline a plain
    projection into every filter on it, making the generated code too large for the JVM to compile.
    """
    parsed = _parse_object_sql(
        text, f"struct<{to_ddl(fields)}, {_END_SENTINEL} string>"
    )
    columns = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return df.selectExpr(
        "*",
        f"inline_outer(transform({parsed}, doc -> if(doc IS NULL, NULL, struct({columns}))))",
    )


def explode_json_keys(df: DataFrame, text: str) -> DataFrame:
    """Explode each row into one row per top-level JSON key, adding ``json_key`` and ``value_kind``."""
    # Parsing as a string map accepts arbitrary keys but drops quotes, so first tag each string with an "s" prefix.
    tagged = df.withColumn(
        "_marked", F.regexp_replace(text, rf'"({_STRING_BODY}"?)', '"s$1')
    )
    parsed = tagged.selectExpr(
        "*",
        f"explode_outer({_parse_object_sql('_marked', 'map<string,string>')}) AS _object",
    )
    deduplicated_entries = """
        if(size(array_distinct(_keys)) = size(_keys),
           map_entries(_object),
           filter(map_entries(_object), (entry, i) -> i = size(_keys) - array_position(reverse(_keys), entry.key)))
    """
    value_kind = """
        CASE left(_entry.value, 1)
            WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            ELSE if(_entry.value IS NULL, 'null', 'number')
        END
    """
    return (
        parsed.withColumn("_keys", F.map_keys("_object"))
        .selectExpr(*df.columns, f"explode({deduplicated_entries}) AS _entry")
        .selectExpr(
            *df.columns,
            "substr(_entry.key, 2) AS json_key",
            f"{value_kind} AS value_kind",
        )
    )


def is_json_string_sql(text: str, key: str) -> str:
    """Return SQL that checks whether a JSON key holds a string. Parsing as a string loses the original type."""
    return f"schema_of_variant(from_json({nan_to_null_sql(text)}, '{key} variant').{key}) <=> 'STRING'"


def exact_object_sql(text: str, key: str, parsed: str) -> str:
    """Return SQL that extracts a nested object as a JSON string without losing monetary precision.

    Parsing the object as a string converts its numbers through a double. That only loses cents for
    numbers with 14 or more digits, so the object is reparsed only in that case.
    """
    variant = f"from_json({nan_to_null_sql(text)}, '{key} variant').{key}"
    is_lossy = rf"startswith({parsed}, '{{') AND {parsed} RLIKE r'\dE1[3-5]' AND NOT {is_json_string_sql(text, key)}"
    return f"if(contains({parsed}, 'E1') AND {is_lossy}, coalesce(to_json({variant}), {parsed}), {parsed})"
