"""DuckDB SQL reference implementations that independently verify the query results.

Each statement reads the input tables as views of the same name. It may also use the shared steps
in ``ingestion_rules.sql``, which implement the ingestion rules per field using plain joins.
"""

from importlib.resources import files


def sql_for(query_name: str) -> str:
    """Return the full SQL statement for the named query, including the shared ingestion rules."""
    sql_dir = files(__name__)
    return (sql_dir / "ingestion_rules.sql").read_text() + (
        sql_dir / f"{query_name}.sql"
    ).read_text()
