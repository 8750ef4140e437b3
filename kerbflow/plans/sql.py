"""Reference DuckDB SQL that defines the expected output of each exact (non-approximate) job.

Each statement is stored next to the job's code as ``<job>.sql`` and may use the views in ``views/``.
The statements favour clarity over performance; the tests compare each job's output with its reference SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_VIEWS_DIR = _PLANS_DIR / "views"


def list_statement_names() -> list[str]:
    return sorted(
        path.stem for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _VIEWS_DIR
    )


def load_statement(job: str) -> str:
    """Return the job's SQL with the views it depends on included as CTEs."""
    (path,) = (
        path for path in _PLANS_DIR.glob(f"*/{job}.sql") if path.parent != _VIEWS_DIR
    )
    return with_views(path.read_text())


def with_views(sql: str) -> str:
    views: dict[str, str] = {}

    def collect_views(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text, re.IGNORECASE):
            path = _VIEWS_DIR / f"{name}.sql"
            if name not in views and path.exists():
                collect_views(path.read_text())
                views[name] = path.read_text()

    collect_views(sql)
    if not views:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{text})" for name, text in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
