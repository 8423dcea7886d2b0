"""Reference SQL: each query's result stated as plain SQL over the landed tables.

A query may ship a ``<query>.sql`` file beside its code.  The SQL is written
for DuckDB with the tables registered as views under their own names, and it
states *what* a query returns with no regard for scale, so tests can compare
the Spark plan against it.  A file may start with ``-- with: <fragment>``
lines; each names a ``_<fragment>.sql`` file of shared common table
expressions (without ``WITH``) placed in front of the query's own text, which
then continues the list of expressions or starts the final ``SELECT``.
"""

from __future__ import annotations

from importlib import resources

AREAS = ("cost", "traffic", "logs", "resources", "database", "panels")


def _read(area: str, file_name: str) -> str | None:
    path = resources.files(f"skyledger.plans.{area}").joinpath(file_name)
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql(name: str) -> str | None:
    """The reference SQL of a query, with its shared fragments in front."""
    for area in AREAS:
        text = _read(area, f"{name}.sql")
        if text is None:
            continue
        fragments = []
        body = []
        for line in text.splitlines():
            if line.startswith("-- with:"):
                fragment = _read(area, f"_{line.split(':', 1)[1].strip()}.sql")
                if fragment is None:
                    raise FileNotFoundError(line)
                fragments.append(fragment.strip().rstrip(","))
            else:
                body.append(line)
        own = "\n".join(body).strip()
        if not fragments:
            return own
        joiner = "\n" if own[:6].lower() == "select" else ",\n"
        return "WITH\n" + ",\n".join(fragments) + joiner + own
    return None


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for area in AREAS:
        for entry in resources.files(f"skyledger.plans.{area}").iterdir():
            name = entry.name
            if name.endswith(".sql") and not name.startswith("_"):
                query = name[: -len(".sql")]
                out[query] = reference_sql(query)
    return out
