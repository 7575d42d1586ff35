"""Whole queries and jobs over the catalog snapshots.

Each query function takes a Spark session and the location of the snapshots
(a folder of Parquet snapshots, a mapping of name to DataFrame, or a
``Snapshots`` object) plus its own parameters, all with defaults, and
returns a lazy DataFrame.  Jobs that publish data also write as they run.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns over the snapshot views.

    Each ``<name>.sql`` file beside the query code reads views named after the
    snapshots (``meta_db``, ``meta_table``, ``meta_column``,
    ``detail_partition_registry``) and uses the query's default parameters.
    """
    return (_HERE / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    """Names of all queries that have an expected-result statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
