"""Reference queries in plain DuckDB SQL that expand every event into all of its windows."""

from __future__ import annotations

from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def with_definitions(query: str) -> str:
    """Build a complete SQL statement by prepending ``definitions.sql`` to the query."""
    definitions = (_PLANS_DIR / "definitions.sql").read_text(encoding="utf-8")
    return f"{definitions}SELECT * FROM (\n{query})"


def load_oracle_statements() -> dict[str, str]:
    """Load the reference SQL by query name. Input tables must exist as views of the same name."""
    paths = sorted(_PLANS_DIR.glob("*/sql/*.sql"))
    return {
        path.stem: with_definitions(path.read_text(encoding="utf-8")) for path in paths
    }
