"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

``sql/<query>.sql`` defines a query over views named after the input tables. ``{{name}}`` is a placeholder for the
subquery in ``sql/parts/<name>.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql_definitions() -> dict[str, str]:
    """Return the fully expanded SQL for every query that has a definition, keyed by query name."""
    scripts = sorted(
        (entry for entry in _SQL_DIR.iterdir() if entry.is_file()),
        key=lambda entry: entry.name,
    )
    return {
        script.name.removesuffix(".sql"): expand_sql_template(script.read_text("utf-8"))
        for script in scripts
    }


def expand_sql_template(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its parenthesized subquery."""

    def render_subquery(match: re.Match) -> str:
        return (
            "(\n"
            + expand_sql_template(
                (_SQL_DIR / "parts" / f"{match[1]}.sql").read_text("utf-8")
            )
            + ")"
        )

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, sql)
