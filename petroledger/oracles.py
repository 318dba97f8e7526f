"""DuckDB SQL that states the results of the named queries.

Each ``sql/<query>.sql`` file is a single DuckDB query over views named after
the stored tables (``fuel_sales``, ``fuel_stations``, ...).  The test suite
runs each one beside its Spark query and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
