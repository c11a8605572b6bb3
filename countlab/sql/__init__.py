"""Reference SQL of the deterministic queries, used to test them against DuckDB.

Each ``<name>.sql`` file in this folder computes the table of the query of
the same name from the landed tables (registered as views under their own
names).  A file may build on other files of this folder: its first line
``-- uses: a, b`` names them, and :func:`statement` places them in front as
common table expressions, dependencies first.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@lru_cache(maxsize=None)
def _read(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:"):].split(",") if u.strip())
    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- uses:"))
    return body.strip().rstrip(";"), uses


def _order(name: str, seen: list[str]) -> None:
    _, uses = _read(name)
    for dep in uses:
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The complete SQL statement for ``name``, with its building blocks inlined."""
    order: list[str] = []
    _order(name, order)
    body, _ = _read(name)
    deps = [d for d in order if d != name]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[0]}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"
