"""DuckDB SQL that states what a query returns, kept beside the queries as ``sql/<query>.sql`` in each package.

Each file reads the raw tables as views named after them (``city_temps``, ``country_temps``, ...)
and returns the same rows as the Spark query of the same name. The test suite runs both and
compares them. Queries whose result is open (previews of any rows) have no file.
"""

from __future__ import annotations

from importlib import resources


# Packages whose ``sql`` folder holds statements of their queries' results.
PACKAGES = ("thermograph.plans", "thermograph.streaming")


def oracle_queries() -> dict[str, str]:
    """Map query name to its DuckDB SQL text."""
    out = {}
    for package in PACKAGES:
        folder = resources.files(package).joinpath("sql")
        for entry in sorted(folder.iterdir(), key=lambda p: p.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
