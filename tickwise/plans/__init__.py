"""Named end-to-end jobs.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the
tracker's tables from ``folder`` and composes operators.  Where a job's result
can be stated in SQL, the statement sits beside it as ``<job>.sql`` (DuckDB
dialect, over views named after the tables) and the tests compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def result_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def result_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
