"""Expected-result SQL for the queries, as DuckDB text over the raw tables.

Each ``<query>.sql`` file beside this module states in plain SQL what its
query returns, with the raw tables available under their own names.  A file
whose first line is ``-- requires: silver`` or ``-- requires: star`` is
prefixed with the shared silver (and star) common table expressions.  The
tests run these through DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDES = {"silver": ("silver_tables",), "star": ("silver_tables", "star_tables")}


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    preludes = {p for parts in _PRELUDES.values() for p in parts}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in preludes)


def expected_sql(name: str) -> str:
    """The complete SQL text of query ``name``."""
    body = _read(name)
    first = body.splitlines()[0] if body else ""
    needs = first.removeprefix("-- requires:").strip() if first.startswith("-- requires:") else ""
    body = _strip_comments(body).strip()
    if not needs:
        return body
    ctes = ",\n".join(_strip_comments(_read(p)).strip() for p in _PRELUDES[needs])
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
