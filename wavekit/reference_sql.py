"""Reference SQL for queries whose result plain SQL can state.

Each ``NAME.sql`` file sits beside the code of the query it describes and is
written for DuckDB over the stored tables registered as views under their
own names (``wave_2020`` .. ``wave_2024``, ``codebook``).  A file may use the
relations ``harmonized``, ``raw_waves`` and ``latest`` (defined in the files
of those names in ``operators``); :func:`reference_sql` adds them as
common table expressions.  The test suite runs these against DuckDB and
compares with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_SUBDIRS = ("operators", "sources", "plans", "streaming")
# relations a query file may use, in dependency order
_SHARED = ("harmonized", "raw_waves", "latest")


def _find(name: str) -> Path | None:
    for sub in _SUBDIRS:
        p = _ROOT / sub / f"{name}.sql"
        if p.exists():
            return p
    return None


def available() -> list[str]:
    names = set()
    for sub in _SUBDIRS:
        for p in (_ROOT / sub).glob("*.sql"):
            names.add(p.stem)
    return sorted(names - set(_SHARED))


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    path = _find(name)
    if path is None:
        raise KeyError(name)
    body = _strip_comments(path.read_text())
    ctes = []
    used = set()
    text = body
    # pull in shared relations the body (or an earlier shared one) refers to
    for shared in reversed(_SHARED):
        if re.search(rf"\b{shared}\b", text):
            used.add(shared)
            text += "\n" + _strip_comments(_find(shared).read_text())
    for shared in _SHARED:
        if shared in used:
            ctes.append(f"{shared} AS (\n{_strip_comments(_find(shared).read_text())}\n)")
    if not ctes:
        return body
    prefix = "WITH " + ",\n".join(ctes)
    if re.match(r"(?is)^with\s", body):
        return prefix + ",\n" + re.sub(r"(?is)^with\s+", "", body, count=1)
    return prefix + "\n" + body
