"""Reference SQL for the jobs, written for DuckDB over the tables as views.

A `.sql` file in `sql/` states in plain SQL what a Spark job computes; tests
run both and compare.  A file may name shared relations on a `-- uses:` line.
`firsts`, `events` and `versions` are prepended as common table expressions;
`clean` is a view of the stored clean table, which the caller provides.  Three macros keep the exact
rounding and date rules in one place:

  {{ts:x}}       parse ticket date text x to a TIMESTAMP, NULL when it does not parse
  {{pct1:b,n}}   100 * b / n rounded to 1 decimal, halves away from zero
  {{pct2:b,n}}   the same to 2 decimals
  {{mean1:x}}    aggregate: exact mean of x rounded to 1 decimal, halves away from zero
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Same shape as deskpulse.functions.dates.TICKET_TIME.
_TIME_RE = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2}(?:\.\d+)?))?(Z|[+-]\d{2}:\d{2})?)? *$"


def _group(x: str, i: int) -> str:
    return f"regexp_extract({x}, '{_TIME_RE}', {i})"


def _ts(x: str) -> str:
    def g(i: int) -> str:
        return _group(x, i)

    zone = g(5)
    offset = (
        f"(CASE WHEN {zone} LIKE '+%' THEN 1 WHEN {zone} LIKE '-%' THEN -1 ELSE 0 END)"
        f" * (coalesce(try_cast(substr({zone}, 2, 2) AS INTEGER), 0) * 60"
        f" + coalesce(try_cast(substr({zone}, 5, 2) AS INTEGER), 0))"
    )
    local = (
        f"try_cast({g(1)} || ' ' || coalesce(nullif({g(2)}, ''), '00') || ':' || coalesce(nullif({g(3)}, ''), '00')"
        f" || ':' || coalesce(nullif({g(4)}, ''), '00') AS TIMESTAMP)"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_TIME_RE}') AND coalesce(try_cast(nullif({g(2)}, '') AS INTEGER), 0) < 24"
        f" THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END)"
    )


def _pct(b: str, n: str, scale: int) -> str:
    return f"(CASE WHEN ({n}) > 0 THEN ((200 * {scale} * ({b}) + ({n})) // (2 * ({n}))) / {float(scale)} END)"


def _mean1(x: str) -> str:
    units = f"CAST(sum(CAST({x} AS DECIMAL(38,8))) * 100000000 AS HUGEINT)"
    n = f"count({x})"
    return (
        f"(CASE WHEN {n} > 0 THEN sign({units}) * ((2 * abs({units}) + {n} * 10000000) // (2 * {n} * 10000000))"
        f" / 10.0 END)"
    )


_MACRO = re.compile(r"\{\{(\w+):([^}]*)\}\}")


def _expand(sql: str) -> str:
    def one(m: re.Match) -> str:
        name, args = m.group(1), [a.strip() for a in m.group(2).split(",")]
        if name == "ts":
            return _ts(args[0])
        if name == "pct1":
            return _pct(args[0], args[1], 10)
        if name == "pct2":
            return _pct(args[0], args[1], 100)
        if name == "mean1":
            return _mean1(args[0])
        raise ValueError(f"unknown macro {name}")

    return _MACRO.sub(one, sql)


@cache
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(sql: str) -> list[str]:
    m = re.search(r"^-- uses: (.*)$", sql, re.M)
    return [u.strip() for u in m.group(1).split(",")] if m else []


# The view that callers provide.
CLEAN = "clean"
# Files that define shared relations only and are not queries themselves.
_HELPERS = {"firsts", "events", "versions"}


def _ctes(name: str, seen: dict[str, str]) -> None:
    for dep in _uses(_body(name)):
        if dep not in seen and dep != CLEAN:
            _ctes(dep, seen)
            seen[dep] = _expand(_body(dep))


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL for query `name`."""
    seen: dict[str, str] = {}
    _ctes(name, seen)
    main = _expand(_body(name))
    if not seen:
        return main
    defs = ",\n".join(f"{dep} AS (\n{body}\n)" for dep, body in seen.items())
    code = "\n".join(line for line in main.splitlines() if not line.startswith("--")).lstrip()
    if code[:5].upper() == "WITH ":
        return f"WITH {defs},\n{code[5:]}"
    return f"WITH {defs}\n{code}"


def available(with_clean: bool = True) -> list[str]:
    """Names of queries that have reference SQL; `with_clean` adds those that read the view `clean`."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _HELPERS)
    return [name for name in names if with_clean or CLEAN not in _uses(_body(name))]
