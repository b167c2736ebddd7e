"""Plain-SQL statements of what several jobs compute, kept beside their code.

Each ``<job>.sql`` file states a job's result over the tables ``subscriber_extract``,
``subscriber_staging`` and ``subscriber_changes`` in portable analytic SQL (written
for DuckDB), independently of the Spark implementation; the tests run both and
compare. A file may embed another job's statement as ``{{other_job}}``, which
expands to that statement in parentheses.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def statement_names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str | None:
    """The SQL text stating job ``name``, with embedded statements expanded; None if there is none."""
    path = _files().get(name)
    if path is None:
        return None
    text = path.read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))

    def expand(m: re.Match) -> str:
        inner = statement(m.group(1))
        if inner is None:
            raise KeyError(f"{name}.sql embeds unknown statement {m.group(1)}")
        return f"({inner})"

    return _INCLUDE.sub(expand, body).strip().rstrip(";")
