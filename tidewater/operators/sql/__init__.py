"""DuckDB reference queries, kept beside the jobs they check.

Each ``<query>.sql`` file states in plain SQL what one job returns, over the
stored tables registered as views under their own names.  A file may begin
with ``-- uses: a, b`` to pull in shared common table expressions from
``a.sql`` and ``b.sql``.  They serve as independent checks in the tests; the
jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name``, with its shared parts inlined."""
    body = _read(name)
    first = body.splitlines()[0] if body else ""
    uses: list[str] = []
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    if not uses:
        return body
    ctes = ",\n".join(_strip_comments(_read(u)) for u in uses)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
