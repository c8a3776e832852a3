"""Reference SQL of the queries, for checking them against DuckDB.

Each `<query>.sql` file sits beside the module that implements the query. The
SQL reads the source tables as views named after them and states the query's
result independently of the Spark plan (correlated lookups, no shortcuts).
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("cargoledger.plans", "cargoledger.operators", "cargoledger.sources", "cargoledger.streaming")


def reference_sql(name: str) -> str:
    """The reference SQL text of query `name`."""
    for pkg in PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    """Every reference SQL text, keyed by query name."""
    out = {}
    for pkg in PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))
