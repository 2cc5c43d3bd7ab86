"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``.sql`` file sits beside the operators it checks. Files that read the
staged runs refer to ``staged_runs``, which ``with_staged_runs`` supplies as a
common table expression built from ``staged_runs.sql``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def sql(name: str) -> str:
    """The text of ``<name>.sql`` next to this module."""
    return (HERE / f"{name}.sql").read_text()


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def with_staged_runs(name: str, *more: str) -> str:
    """``<name>.sql`` with ``staged_runs`` (the first-load staging SQL) and any further
    named ``.sql`` files defined as common table expressions, in order."""
    ctes = ["staged_runs", *more]
    defs = ",\n".join(f"{c} AS (\n{_body(sql(c))}\n)" for c in ctes)
    return f"WITH {defs}\n{_body(sql(name))}"
