"""Reference SQL for the jobs, kept beside them as ``.sql`` files.

Each file states what a job returns in plain SQL over the raw tables
(registered as views under their table names). The test suite runs them on
DuckDB and compares with the Spark jobs. ``compose`` inlines one statement
as a named common table expression of another.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def compose(outer: str, **inner: str) -> str:
    """``WITH a AS (<sql a>), … <outer sql>`` from file names."""
    return with_relations(sql_text(outer), **{alias: sql_text(src) for alias, src in inner.items()})


def with_relations(outer_sql: str, **inner_sql: str) -> str:
    """Statement text ``outer_sql`` with each ``inner_sql`` bound to its alias (nesting allowed)."""
    ctes = ",\n".join(f"{alias} AS (\n{sql}\n)" for alias, sql in inner_sql.items())
    lines = outer_sql.strip().splitlines()
    body = [ln for ln in lines if not ln.lstrip().startswith("--")]
    text = "\n".join(body).lstrip()
    if text[:5].upper() == "WITH ":
        # The outer statement has its own common table expressions: extend its list.
        return f"WITH {ctes},\n{text[5:]}"
    return f"WITH {ctes}\n{text}"


def first_seen_sql() -> str:
    """First-seen shop records over the flattened responses, as one statement."""
    return compose("poi_first_seen", f="poi_flatten")
