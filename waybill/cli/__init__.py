"""The ``waybill`` command-line interface."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from waybill.cli import batch, streams, views
from waybill.cli.command import InputPath
from waybill.session import build_session, session_settings, shuffle_settings
from waybill.sources.files import HadoopFileSystem


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        "waybill", description="Order events and delivery analytics on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for group in (batch.commands, streams.commands, views.commands):
        group.add_to(subparsers)
    return parser


def _settings_for_inputs(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, str]:
    fs = HadoopFileSystem(spark)
    paths = [
        value
        for value in vars(options).values()
        if isinstance(value, InputPath) and fs.exists(value)
    ]
    return shuffle_settings(spark, sum(map(fs.total_size, paths))) if paths else {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Exit with an error message and status 1 on a missing input or invalid argument."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("waybill").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with session_settings(spark, _settings_for_inputs(spark, options)):
            options.command(spark, options)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"waybill: {exc}") from exc
