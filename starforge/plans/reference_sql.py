"""DuckDB SQL that states what each query returns, used to test the Spark plans.

Each query's SQL is the file ``<name>.sql`` in this package, beside the plan
code. A file may read other named results (``fact_sales``, ``dim_products``)
as if they were tables; its first line lists them as ``-- uses: a, b``.
``reference_sql(name)`` inlines those, recursively and in dependency order,
as ``WITH ... AS MATERIALIZED`` clauses, giving one statement over the source
tables alone. Materializing keeps row numbering identical for every reader.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).resolve().parent


def _split(text: str) -> tuple[tuple[str, ...], str]:
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:") :].split(",") if u.strip())
        return uses, rest.strip().rstrip(";")
    return (), text.strip().rstrip(";")


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    return _split((HERE / f"{name}.sql").read_text())


def _order(name: str, seen: list[str]) -> None:
    for dep in _read(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained DuckDB statement for query ``name``."""
    return compose_sql((HERE / f"{name}.sql").read_text())


def compose_sql(text: str) -> str:
    """Inline the named results a SQL text reads (its ``-- uses:`` line)."""
    uses, body = _split(text)
    deps: list[str] = []
    for dep in uses:
        if dep not in deps:
            _order(dep, deps)
            deps.append(dep)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS MATERIALIZED (\n{_read(d)[1]}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
