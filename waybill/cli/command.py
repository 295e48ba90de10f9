"""Helpers for declaring CLI commands. A function's name and docstring become the command name and help text."""

from __future__ import annotations

import argparse
import signal
from collections.abc import Callable
from threading import Event

from pyspark.sql import SparkSession

Command = Callable[[SparkSession, argparse.Namespace], None]
Argument = Callable[[argparse.ArgumentParser], object]


def argument(name: str, description: str, **kwargs) -> Argument:
    """Define an ``argparse`` argument that can be shared across commands."""
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


class InputPath(str):
    """Path to a batch job input whose data size determines the number of shuffle partitions."""


def input_argument(name: str, description: str) -> Argument:
    """Define an input path argument for a batch job."""
    return argument(name, description, type=InputPath)


def flag(name: str, description: str) -> Argument:
    """Define a boolean flag that defaults to False."""
    return argument(name, description, action="store_true")


OUTPUT = argument("output", "folder under which the outputs are kept")
KEEP_STATUS = flag(
    "--keep-status", "don't let reviews and unknown events overwrite an order's status"
)


def create_stop_event(options: argparse.Namespace) -> Event | None:
    """Return an event that is set on SIGINT or SIGTERM for graceful shutdown, or None without ``--loop``."""
    if not options.loop:
        return None
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


class CommandGroup:
    """Registry of CLI commands. Call it with a command's arguments to get a decorator that registers the command."""

    def __init__(self) -> None:
        self._arguments: dict[Command, tuple[Argument, ...]] = {}

    def __call__(self, *arguments: Argument) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self._arguments[command] = arguments
            return command

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered command."""
        for command, arguments in self._arguments.items():
            name = command.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            )
            parser.set_defaults(command=command)
            for add_argument in arguments:
                add_argument(parser)
