"""JDBC access to relational databases. The JDBC driver jar must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.schemas import Schema


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties such as ``user``, and a limit on concurrent connections."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _options(self) -> dict[str, str]:
        return {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.properties}

    def read(
        self, spark: SparkSession, table: str, schema: Schema, split_by: str
    ) -> DataFrame:
        """Read the schema's columns in parallel, range-partitioned by the timestamp column ``split_by``.

        The first range includes nulls and the outer ranges are unbounded, so each row is read exactly
        once as long as its ``split_by`` value doesn't change during the read.
        """
        bounds_query = f"(SELECT MIN({split_by}) AS earliest, MAX({split_by}) AS latest FROM {table}) bounds"
        earliest, latest = spark.read.jdbc(
            self.url, bounds_query, properties=self._options()
        ).first()
        predicates = time_range_predicates(split_by, earliest, latest, self.connections)
        rows = spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )
        return rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in schema.items()
            )
        )

    def replace(self, rows: DataFrame, table: str) -> None:
        """Truncate and reload a table, preserving its definition, indexes and grants."""
        options = {
            **self._options(),
            "numPartitions": str(self.connections),
            "truncate": "true",
        }
        rows.write.jdbc(self.url, table, mode="overwrite", properties=options)


def time_range_predicates(
    column: str, earliest: datetime | None, latest: datetime | None, count: int
) -> list[str]:
    """Build SQL predicates that split a time range into ``count`` equal intervals. Each row matches exactly one."""
    if earliest is None or earliest == latest or count < 2:
        return ["1 = 1"]
    stride = (latest - earliest) / count
    bounds = sorted(
        {(earliest + stride * i).isoformat(" ", "seconds") for i in range(1, count)}
    )
    inner_predicates = [
        f"{column} >= '{start}' AND {column} < '{end}'"
        for start, end in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < '{bounds[0]}' OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= '{bounds[-1]}'",
    ]
