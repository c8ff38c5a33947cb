"""Check that the documentation lists every named query, command and stream consumer."""

import re
from pathlib import Path

from knockwatch.cli import COMMANDS
from knockwatch.cli.live import CONSUMERS
from knockwatch.queries.catalog import discover_queries

ROOT = Path(__file__).parents[1]


def test_every_named_query_is_documented():
    documented_queries = re.findall(
        r"(?m)^\| `(\w+)` \|", (ROOT / "docs/queries.md").read_text()
    )
    assert sorted(documented_queries) == sorted(discover_queries())


def test_readme_lists_every_command_and_consumer():
    readme = (ROOT / "README.md").read_text()
    names = [*(command.name for command in COMMANDS), *CONSUMERS]
    assert not [name for name in names if f"`{name}`" not in readme]
