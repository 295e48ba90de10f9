"""Tests that the documentation lists every query and CLI command."""

import re
from pathlib import Path

from waybill.cli import build_parser
from waybill.queries.catalog import all_queries

ROOT = Path(__file__).parents[1]


def test_docs_list_all_queries():
    documented_queries = re.findall(
        r"^\| `(\w+)` \|",
        (ROOT / "docs" / "queries.md").read_text("utf-8"),
        re.MULTILINE,
    )
    assert documented_queries == list(all_queries())


def test_readme_lists_all_commands():
    commands = re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    readme = (ROOT / "README.md").read_text("utf-8")

    assert commands
    assert [
        name for name in commands if not re.search(rf"(`|waybill ){name}[` ]", readme)
    ] == []
