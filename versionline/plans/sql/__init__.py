"""DuckDB SQL stating what each query returns, one file per query.

The statements read the tables as views named after them.  They serve as
independent oracles in the tests: each is written from the query's
definition, not from the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every query that has an oracle."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
