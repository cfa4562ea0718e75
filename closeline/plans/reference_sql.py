"""Reference SQL (DuckDB dialect) for the jobs, used to test them.

Each job with a stated result has ``<job name>.sql`` beside this module.
A file may start with ``-- uses: a, b`` to name other files whose queries it
reads as tables; ``reference_sql`` puts those in front as common table
expressions, so every file stays a short, independent statement of what its
job returns over the landed tables (``daily_quotes``, ``instruments``, ...).
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def _body(name: str) -> tuple[str, tuple[str, ...]]:
    text = (_HERE / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:") :].split(",") if u.strip())
    return text.strip().rstrip(";"), uses


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[1]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``, with the queries it uses inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)[0]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[0]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
