"""Load each job's equivalent DuckDB SQL query, which reads from views named after the input tables."""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_statement(name: str) -> str:
    """Load the statement in ``<name>.sql`` and expand its subquery placeholders."""
    path = next(Path(__file__).parent.glob(f"*/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL statement named {name}.")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
