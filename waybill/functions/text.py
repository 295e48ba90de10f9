"""String predicates and display formatting. Whitespace includes all Unicode whitespace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_not_blank(column: str) -> Column:
    """Return false for null, empty or whitespace-only strings, and true otherwise."""
    return F.expr(rf"coalesce({column} RLIKE r'(?U)\S', false)")


def strip_whitespace(column: str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` would leave tabs and line breaks."""
    return F.regexp_replace(column, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def display_label(column: str) -> Column:
    """Turn a code such as ``SHIPPED_TO_CARRIER`` into ``Shipped To Carrier``, and null into empty text."""
    words = f"transform(split(lower({column}), '_'), word -> upper(left(word, 1)) || substr(word, 2))"
    return F.expr(f"coalesce(array_join({words}, ' '), '')")


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching the CSV reader."""
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if dtype == "string" else name
            for name, dtype in df.dtypes
        )
    )
