"""Reports on load output, read back from the tables and the dead letters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from driftdock.functions.sql_text import literal, quoted
from driftdock.runtime.frames import create_local_df
from driftdock.storage.dataset import Dataset
from driftdock.storage.dead_letters import DeadLetters
from driftdock.storage.scans import registered_columns, scan_tables


def outcomes(
    dataset: Dataset, dead_letters: DeadLetters, batch_prefix: str = ""
) -> DataFrame:
    """Return one row per landed row and per dead letter in the completed batches.

    Each row has its ``seq``, its origin fields, and an ``outcome``: ``landed`` or the rejection
    reason. ``filled_columns`` counts a landed row's non-null columns; unless it is used, only the
    metadata columns are read. A ``batch_prefix`` limits the result to batches whose names start
    with it, and only their files are opened.
    """
    labels = dataset.labels(prefix=batch_prefix)

    def select_landed_outcomes(
        df: DataFrame, column_types: dict[str, str]
    ) -> DataFrame:
        non_null_flags_expr = ", ".join(
            f"{quoted(name)} IS NOT NULL" for name in ("_seq", *column_types)
        )
        non_null_count_expr = (
            f"size(array_remove(array({non_null_flags_expr}), false)) - 1"
        )
        return df.selectExpr(
            "_seq AS seq",
            "_metadata.*",
            "'landed' AS outcome",
            f"{non_null_count_expr} AS filled_columns",
        )

    dead_letters_df = dead_letters.read(lambda label: label in labels)
    rejected_df = dead_letters_df.selectExpr(
        "seq", "origin.*", "letter.error.reason AS outcome"
    )
    outcomes_df = scan_tables(dataset, select_landed_outcomes, labels).unionByName(
        rejected_df, allowMissingColumns=True
    )
    return (
        outcomes_df.filter(col("batch").startswith(batch_prefix))
        if batch_prefix
        else outcomes_df
    )


def count_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Count ``outcomes`` per table and outcome. More rows than distinct seqs means duplicates."""
    return outcomes_df.groupBy("table_name", "outcome").agg(
        count("*").alias("written_rows"),
        count_distinct("seq").alias("distinct_seqs"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def profile_columns(dataset: Dataset) -> DataFrame:
    """Profile every column over landed rows: table row count, non-null count and numeric sum."""

    def compute_column_stats(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
        # Nest the table name in the stats struct. With the grouping key itself in the result,
        # Spark would union the scans partition by partition, and one task would aggregate them all.
        stats_expr = ", ".join(
            "struct(_metadata.table_name AS table_name, count(*) AS table_rows, "
            f"{literal(name)} AS column_name, count({quoted(name)}) AS filled_rows, "
            f"{f'sum({quoted(name)})' if data_type == 'double' else 'DOUBLE(NULL)'} AS number_sum)"
            for name, data_type in {"_seq": "bigint", **column_types}.items()
        )
        stats_df = df.groupBy("_metadata.table_name").agg(
            expr(f"array({stats_expr}) AS figures")
        )
        return stats_df.selectExpr("inline(figures)")

    profiles_df = scan_tables(dataset, compute_column_stats, busy_apart=False)
    return (
        registered_columns(dataset)
        .join(profiles_df, ["table_name", "column_name"], "left")
        .fillna(0, ["table_rows", "filled_rows"])
    )


def profile_table(dataset: Dataset, table: str) -> DataFrame:
    """Profile each column of a table: non-null count, and numeric sum or total string length."""
    df = dataset.table(table)
    stats_expr = ", ".join(f"""struct(
            {literal(name)} AS column_name,
            count({quoted(name)}) AS filled_rows,
            {f"sum({quoted(name)})" if data_type == "double" else "DOUBLE(NULL)"} AS number_sum,
            {f"sum(length({quoted(name)}))" if data_type == "string" else "BIGINT(NULL)"} AS text_length
        )""" for name, data_type in dataset.tables[table].column_types.items())
    stats_df = df.selectExpr(f"array({stats_expr}) AS figures")
    return stats_df.selectExpr(f"{literal(table)} AS table_name", "inline(figures)")


def compare_old_and_new(dataset: Dataset, table: str) -> DataFrame:
    """Compare per-column non-null counts in a table's adopted (pre-existing) and landed rows."""
    dataset.refresh()
    stats_expr = ", ".join(f"""struct(
            {literal(name)} AS column_name,
            count_if(_seq IS NULL AND {quoted(name)} IS NOT NULL) AS old_filled,
            count_if(_seq IS NOT NULL AND {quoted(name)} IS NOT NULL) AS new_filled
        )""" for name in dataset.tables[table].column_types)
    stats_df = dataset.table(table).selectExpr(
        "count(*) AS rows", f"array({stats_expr}) AS figures"
    )
    return stats_df.selectExpr(
        f"{literal(table)} AS table_name", "rows AS table_rows", "inline(figures)"
    )


def batch_history(dataset: Dataset, dead_letters: DeadLetters) -> DataFrame:
    """Count landed rows, dead letters, added columns and total columns per batch and table."""
    dataset.refresh()
    column_entries = [
        {
            "table_name": table.name,
            "entries": [column.entry for column in table.columns],
        }
        for table in dataset.tables.values()
    ]
    batches = [
        {"batch": batch.name, "entry": batch.entry}
        for batch in dataset.batches.values()
    ]
    return (
        outcomes(dataset, dead_letters)
        .groupBy("batch", "table_name")
        .agg(
            count_if(col("outcome") == "landed").alias("landed_rows"),
            count_if(col("outcome") != "landed").alias("dead_letters"),
        )
        .join(
            create_local_df(dataset.spark, batches, "batch STRING, entry BIGINT"),
            "batch",
        )
        .join(
            create_local_df(
                dataset.spark,
                column_entries,
                "table_name STRING, entries ARRAY<BIGINT>",
            ),
            "table_name",
            "left",
        )
        .selectExpr(
            "batch",
            "table_name",
            "landed_rows",
            "dead_letters",
            "coalesce(array_size(filter(entries, added -> added = entry)), 0) AS columns_added",
            "coalesce(array_size(filter(entries, added -> added <= entry)), 0) AS columns_after",
        )
    )
