"""DuckDB SQL that states what some jobs return, one ``<job>.sql`` file per job in ``sql/``.

The SQL reads views named like the source tables. It is an independent,
single-machine statement of each job's result, used to test the Spark jobs.
Statements over the star schema start with the shared definition that
``{star}`` stands for.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    star = (SQL_DIR / "shared" / "star.sql").read_text().rstrip()
    return {p.stem: p.read_text().replace("{star}", star) for p in sorted(SQL_DIR.glob("*.sql"))}
