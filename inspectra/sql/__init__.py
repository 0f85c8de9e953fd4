"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each file computes one query over the landed tables registered as views under
their own names; the test suite compares the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
