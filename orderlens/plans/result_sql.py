"""Independent SQL statements of what some queries return, for testing.

Each ``<query>.sql`` file beside a query's code (in ``orderlens.plans`` and
``orderlens.streaming``) states that query's result in DuckDB SQL over the
raw tables (registered as views under their names). The test-suite runs
both and compares them; the library itself never uses them.
"""

from __future__ import annotations

from importlib import resources


PACKAGES = ("orderlens.plans", "orderlens.streaming")


def result_statements() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the query packages."""
    found = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text()
    return dict(sorted(found.items()))
