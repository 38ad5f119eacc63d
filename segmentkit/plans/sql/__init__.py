"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file computes the job's result directly over the source tables,
registered as views under their own names. The test suite runs them in DuckDB and
compares the rows with the Spark job's output.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
