"""Reference SQL for the jobs in :mod:`copurchase.plans`.

Each ``sql/<name>.sql`` file states, in plain DuckDB SQL over tables registered
under their own names, what one job returns. They serve as independent checks
of the Spark jobs (the same result reached another way), not as an execution
path: mining is written as a recursive query, recommendations as a
nested-loop subset join.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
