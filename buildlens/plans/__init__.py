"""Ready-to-run jobs: each takes (spark, location) and returns a DataFrame.

location is the folder holding the stored tables as <name>.parquet. Optional keyword
parameters carry the analytic's settings with their usual defaults.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """SQL (DuckDB dialect, tables as views under their names) that states what the
    job of the same name returns, for cross-checking on small data."""
    return (_SQL_DIR / f"{name}.sql").read_text()
