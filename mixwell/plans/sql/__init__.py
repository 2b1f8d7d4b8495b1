"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for what it computes and runs over the input tables
registered as views under their own names.  The tests compare the Spark
jobs with these statements.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
