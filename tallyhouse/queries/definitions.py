"""Reference SQL for the queries, to run in DuckDB over the same extracts.

The statements favor clarity over speed and share no code with the Spark plans, so comparing
results validates both. A ``$name`` placeholder expands to the subquery in ``sql/name.sql``.
"""

import re
from importlib.resources import files


def get_statement_names() -> set[str]:
    """Return the names of all SQL statements, including shared subqueries."""
    return {
        entry.name.removesuffix(".sql")
        for entry in (files(__package__) / "sql").iterdir()
    }


def definition(name: str) -> str:
    """Load the SQL statement ``name`` with its subqueries expanded."""
    return expand_subqueries(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_subqueries(statement: str) -> str:
    """Recursively replace each ``$name`` placeholder in ``statement`` with its subquery."""
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{definition(match[1])})", statement
    )
