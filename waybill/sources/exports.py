"""Readers and writers for the shop's eight export tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from waybill.schemas import EXPORTS
from waybill.session import run_concurrently
from waybill.sources.csv_files import read_csv, write_csv
from waybill.sources.files import HadoopFileSystem
from waybill.sources.tables import read_table


class Exports:
    """The export tables as DataFrames. Each is loaded lazily, so a job requires only the tables it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)

    orders = property(lambda self: self.table("raw_orders"))
    items = property(lambda self: self.table("raw_items"))
    payments = property(lambda self: self.table("raw_payments"))
    reviews = property(lambda self: self.table("raw_reviews"))
    customers = property(lambda self: self.table("raw_customers"))
    sellers = property(lambda self: self.table("raw_sellers"))
    products = property(lambda self: self.table("raw_products"))
    translations = property(lambda self: self.table("raw_translations"))

    def by_name(self) -> dict[str, DataFrame]:
        """Return all eight tables keyed by table name, such as ``raw_orders``."""
        return {name: self.table(name) for name in EXPORTS}

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Exports:
        """Apply a transformation to every table."""
        return Exports(lambda name: func(self.table(name)))


def read_export_tables(spark: SparkSession, data_dir: str) -> Exports:
    """Read the exports from a directory of Parquet tables."""
    return Exports(partial(read_table, spark, data_dir))


def read_csv_exports(
    spark: SparkSession,
    input_dir: str,
    file_names: Mapping[str, str] | None = None,
    multiline: bool | None = None,
) -> Exports:
    """Read the exports from CSV files such as ``raw_orders.csv``, failing fast if any is missing.

    ``file_names`` maps table names to file names, for shops that don't use the defaults.
    Multiline values are detected per table, so files without them remain splittable.
    """
    file_names = file_names or {}
    unknown = sorted(set(file_names) - set(EXPORTS))
    if unknown:
        raise ValueError(
            f"Unknown exports {', '.join(unknown)}; choose from {', '.join(EXPORTS)}"
        )
    paths = {
        name: f"{input_dir}/{file_names.get(name, name + '.csv')}" for name in EXPORTS
    }
    HadoopFileSystem(spark).require(paths.values())
    readers = (
        partial(read_csv, spark, path, EXPORTS[name], multiline)
        for name, path in paths.items()
    )
    tables = dict(zip(paths, run_concurrently(spark, *readers)))
    return Exports(lambda name: tables[name])


def write_csv_exports(exports: Exports, output_dir: str) -> None:
    """Write the tables unchanged, in the format that :func:`read_csv_exports` expects."""
    writers = (
        partial(write_csv, df, f"{output_dir}/{name}.csv")
        for name, df in exports.by_name().items()
    )
    run_concurrently(exports.orders.sparkSession, *writers)
