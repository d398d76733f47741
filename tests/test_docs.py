"""Check that every named query and CLI command is documented."""

from pathlib import Path

from skytally.cli.commands import COMMANDS
from skytally.plans.catalog import named_queries

ROOT = Path(__file__).parent.parent


def find_undocumented_names(doc_path, names):
    text = (ROOT / doc_path).read_text()
    return [name for name in names if f"`{name}`" not in text]


def test_every_named_query_is_documented():
    assert find_undocumented_names("docs/queries.md", named_queries()) == []


def test_every_command_is_documented():
    assert find_undocumented_names("README.md", COMMANDS) == []
