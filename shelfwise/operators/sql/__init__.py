"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file in this folder is DuckDB SQL over the raw tables
(registered as views under their table names) computing the same rows as
the query of that name.  A file whose first line is ``-- uses: NAME``
builds on the common table expressions of ``NAME.sql``; one whose first line is
``-- same as: NAME`` has the same rows as query ``NAME``.  The tests compare
the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources

PRELUDES = {"product_frame", "shopper_frame", "content_frame"}


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Complete SQL per query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        name = entry.name[:-4] if entry.name.endswith(".sql") else None
        if name is None or name in PRELUDES:
            continue
        body = entry.read_text()
        first = body.splitlines()[0] if body else ""
        if first.startswith("-- same as:"):
            # A query whose final rows equal another query's rows.
            other = first.split(":", 1)[1].strip()
            body = _text(other)
            first = body.splitlines()[0] if body else ""
        if first.startswith("-- uses:"):
            preludes = [p.strip() for p in first.split(":", 1)[1].split(",")]
            body = "WITH " + ",\n".join(_text(p).rstrip() for p in preludes) + "\n" + body
    return dict(sorted(out.items()))
