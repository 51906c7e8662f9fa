"""Queries that run a batch job against a sandbox dataset and report on its output."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from driftdock.functions.sql_text import literal
from driftdock.functions.times import utc_day
from driftdock.operators.dead_letters import HOLDS_RAW_MESSAGE
from driftdock.operators.envelope import parse_envelope
from driftdock.operators.inference import infer_event_schema
from driftdock.operators.repairs import needs_repair
from driftdock.operators.routing import validate_with_schema_evolution
from driftdock.operators.schemas import list_columns
from driftdock.plans import (
    compaction,
    daily,
    duplicates,
    erasure,
    rebuild,
    redrive,
    retype,
    tables,
)
from driftdock.queries.trial import Sandbox, ordered_stream
from driftdock.reports import gameplay, written
from driftdock.runtime.actions import run_concurrently
from driftdock.runtime.frames import create_local_df, union_all
from driftdock.sources.inputs import STORED_TABLES, Inputs
from driftdock.storage.dead_letters import DeadLetters
from driftdock.storage.scans import read_landed_rows, registered_columns
from driftdock.streaming.ingest import start_ingestion

_COLUMN = ["table_name", "column_name"]

# Two columns whose declared types conflict with later game releases, and one whose cast may fail.
TYPE_CHANGES = {
    ("client_latency", "latency"): "double",
    ("level_failed", "level_id"): "string",
    ("login", "app_version"): "double",
}


def _loaded(inputs: Inputs, adopted: tuple[str, ...] = ()) -> Sandbox:
    sandbox = _create_warehouse(inputs, adopted)
    sandbox.loader.load(inputs.messages(), "backfill")
    return sandbox


def _create_warehouse(inputs: Inputs, adopted: tuple[str, ...] = ()) -> Sandbox:
    sandbox = Sandbox(inputs.spark, inputs.column_list())
    for table in adopted:
        tables.import_parquet(sandbox.dataset, table, inputs.stored_path(table))
    return sandbox


def _columns_added_by_events(sandbox: Sandbox) -> DataFrame:
    history = list_columns(sandbox.dataset.schemas(whole_history=True))
    added_columns = history.filter("added_seq IS NOT NULL").select(
        *_COLUMN, "added_seq"
    )
    return registered_columns(sandbox.dataset).join(added_columns, _COLUMN)


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load all messages into an empty dataset and profile the resulting columns."""
    sandbox = Sandbox(spark)
    sandbox.loader.load(Inputs(spark, folder).messages(), "backfill")
    return written.profile_columns(sandbox.dataset)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create every missing table from its first valid event, and list the new tables' columns."""
    inputs = Inputs(spark, folder)
    sandbox = _create_warehouse(inputs)
    tables.create_tables(sandbox.dataset, inputs.events())
    return _columns_added_by_events(sandbox).withColumnRenamed(
        "added_seq", "created_seq"
    )


def evolve_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Add the events' new columns to the existing tables, and list the columns added."""
    inputs = Inputs(spark, folder)
    sandbox = _create_warehouse(inputs)
    tables.evolve_tables(sandbox.dataset, inputs.events())
    return _columns_added_by_events(sandbox)


def append_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all messages with schema evolution disabled, and count the outcomes per table."""
    inputs = Inputs(spark, folder)
    sandbox = _create_warehouse(inputs)
    replace(sandbox.loader, evolve=False).load(inputs.messages(), "frozen")
    return written.count_outcomes(sandbox.outcomes()).drop("distinct_seqs")


def ingest_into_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load into a populated warehouse, and compare existing and new rows per column."""
    sandbox = _loaded(Inputs(spark, folder), adopted=STORED_TABLES)
    stats = union_all(
        written.compare_old_and_new(sandbox.dataset, name) for name in STORED_TABLES
    )
    columns = list_columns(sandbox.dataset.schemas(whole_history=True))
    return columns.join(stats, _COLUMN).selectExpr(
        *_COLUMN,
        "column_type",
        "ordinal",
        "added_seq IS NOT NULL AS is_new",
        "table_rows",
        "old_filled",
        "new_filled",
    )


def ingest_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load one batch per day, reopening the dataset each time, and report each run per table."""
    inputs = Inputs(spark, folder)
    sandbox = _create_warehouse(inputs)
    daily.backfill_days(
        sandbox.loader, inputs.messages(), daily.publish_days(inputs.deliveries())
    )
    return written.batch_history(sandbox.dataset, sandbox.dead_letters).selectExpr(
        f"DATE(substr(batch, {len(daily.RUN_PREFIX) + 1})) AS run_day",
        "* EXCEPT (batch)",
    )


def write_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Write every rejected message as a JSON dead letter, then read back and parse the output."""
    inputs = Inputs(spark, folder)
    sandbox = Sandbox(spark)
    events = sandbox.loader.parse(inputs.messages(), "rejected")
    validated_df = validate_with_schema_evolution(events, inputs.schemas(), ["origin"])
    sandbox.dead_letters.write_rejected(validated_df, "rejected")
    keys_expr = "array_join(sort_array(json_object_keys(data)), ',')"
    letters = sandbox.dead_letters.read().select("seq", "letter.error.*", "letter.*")
    return letters.selectExpr(
        "seq",
        "reason",
        "location",
        "`table` AS table_name",
        f"IF({HOLDS_RAW_MESSAGE}, data, NULL) AS raw_message",
        f"IF({HOLDS_RAW_MESSAGE}, NULL, {keys_expr}) AS record_keys",
    )


def redrive_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Redrive the dead-letter backlog and report the outcome of each dead letter."""
    inputs = Inputs(spark, folder)
    sandbox = _create_warehouse(inputs)
    quarantine = sandbox.folder / "unreadable"
    redrive.redrive(sandbox.loader, inputs.letters(), quarantine, "backlog")
    return redrive.read_redrive_outcomes(
        sandbox.loader, inputs.letters(), quarantine, "backlog"
    )


def redrive_own_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Load all messages, then redrive that load's dead letters against the final schemas.

    Counts dead letters by table, original reason and new outcome. Those that now succeed were
    rejected only because they arrived before their column was added.
    """
    sandbox = _loaded(Inputs(spark, folder))
    loader = replace(
        sandbox.loader, dead_letters=DeadLetters(spark, sandbox.folder / "failed_again")
    )
    quarantine = sandbox.folder / "unreadable"
    redrive.redrive(loader, sandbox.dead_letters.as_deliveries(), quarantine, "own")
    outcomes = redrive.read_redrive_outcomes(
        loader, sandbox.dead_letters.as_deliveries(), quarantine, "own"
    )
    return outcomes.groupBy("table_name", "old_reason", "outcome").agg(
        count("*").alias("letter_count")
    )


def ingest_with_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Load with repairs enabled, and compare each outcome with that of a load without repairs."""
    inputs = Inputs(spark, folder)
    sandbox = _create_warehouse(inputs)
    replace(sandbox.loader, repair=True).load(inputs.messages(), "repaired")
    records = parse_envelope(inputs.messages()).selectExpr(
        "*", f"{needs_repair()} AS was_repaired"
    )
    validated_df = validate_with_schema_evolution(
        infer_event_schema(records), inputs.schemas(), ["was_repaired"]
    )
    baseline_df = validated_df.selectExpr(
        "seq", "was_repaired", "coalesce(reason, 'landed') AS old_outcome"
    )
    return baseline_df.join(
        sandbox.outcomes().selectExpr("seq", "outcome AS new_outcome"), "seq"
    )


def rebuild_with_majority_types(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables with each column's most common type, and report per-column statistics."""
    inputs = Inputs(spark, folder)
    sandbox = Sandbox(spark)
    majority_types = rebuild.rebuild_with_majority_types(
        sandbox.loader, inputs.messages()
    )
    non_null_counts = written.profile_columns(sandbox.dataset).select(
        *_COLUMN, "filled_rows"
    )
    return majority_types.drop("ordinal").join(non_null_counts, _COLUMN)


def retype_columns(
    spark: SparkSession,
    folder: str,
    changes: Mapping[tuple[str, str], str] = TYPE_CHANGES,
    cutover_date: date = date(2025, 3, 29),
) -> DataFrame:
    """Load up to ``cutover_date``, retype columns, load the rest, and profile affected tables."""
    inputs = Inputs(spark, folder)
    sandbox = _create_warehouse(inputs, adopted=STORED_TABLES)
    results = []
    before_df, after_df = daily.split_at_day(inputs.messages(), cutover_date)
    sandbox.loader.load(before_df, "before")
    for (table, column), new_type in changes.items():
        if (
            table in sandbox.dataset.tables
            and column in sandbox.dataset.tables[table].column_types
        ):
            failure_count = retype.retype_column(
                sandbox.dataset, table, column, new_type
            )
            results.append(
                {"table_name": table, "column_name": column, "misfits": failure_count}
            )
    sandbox.loader.load(after_df, "after")

    affected_tables = {table for table, _ in changes} & sandbox.dataset.tables.keys()
    stats = union_all(
        written.profile_table(sandbox.dataset, table) for table in affected_tables
    )
    results_df = create_local_df(
        spark, results, "table_name STRING, column_name STRING, misfits BIGINT"
    )
    return (
        registered_columns(sandbox.dataset)
        .join(stats, _COLUMN)
        .join(results_df, _COLUMN, "left")
        .selectExpr(
            *_COLUMN,
            "column_type",
            "ordinal",
            "nvl2(misfits, IF(misfits = 0, 'retyped', 'refused'), 'untouched') AS status",
            "coalesce(misfits, 0) AS misfits",
            "filled_rows",
            "number_sum",
            "text_length",
        )
    )


def dedupe_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated copy of each stored table, and compare row counts per day."""
    inputs = Inputs(spark, folder)
    sandbox = Sandbox(spark)

    def dedupe_and_compare(table: str) -> DataFrame:
        source_df = inputs.stored(table)
        deduped_df = duplicates.write_deduplicated(
            source_df, (sandbox.folder / table).path
        )
        group_exprs = (
            f"{literal(table)} AS source_table",
            f"{utc_day('event_timestamp')} AS event_day",
        )
        return deduped_df.selectExpr(*group_exprs, "true AS is_kept", "event_id").union(
            source_df.selectExpr(*group_exprs, "false", "NULL")
        )

    comparison_dfs = run_concurrently(
        spark, (partial(dedupe_and_compare, table) for table in STORED_TABLES)
    )
    return (
        union_all(comparison_dfs)
        .groupBy("source_table", "event_day")
        .agg(
            count_if(~col("is_kept")).alias("rows_before"),
            count_if("is_kept").alias("rows_after"),
            count_distinct("event_id").alias("event_ids"),
        )
    )


def merge_new_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming purchases into the stored table by event ID, and return the merged table."""
    inputs = Inputs(spark, folder)
    table = "iap_transaction"
    sandbox = _create_warehouse(inputs, adopted=(table,))
    duplicates.merge_new_rows(
        sandbox.loader, inputs.messages(), table, "event_id", "purchases"
    )
    return sandbox.dataset.table(table).selectExpr(
        "_seq AS seq",
        "event_id",
        "event_timestamp",
        "player_id",
        "item_amount",
        "currency_type",
        "currency_amount",
    )


def erase_players(spark: SparkSession, folder: str) -> DataFrame:
    """Load into the stored tables, then erase players who ever opted out of ``remember_me``."""
    inputs = Inputs(spark, folder)
    sandbox = _loaded(inputs, adopted=STORED_TABLES)
    logins = spark.read.parquet(inputs.stored_path("login"))
    player_ids = logins.filter("NOT remember_me").select("player_id")
    return erasure.erase_ids(
        sandbox.dataset, sandbox.dead_letters, "player_id", player_ids
    )


def compact_tables(
    spark: SparkSession,
    folder: str,
    target_bytes: int = compaction.DEFAULT_TARGET_BYTES,
) -> DataFrame:
    """Run streaming ingestion, compact the output files, and report per-table statistics."""
    inputs = Inputs(spark, folder)
    sandbox = _create_warehouse(inputs)
    stream = ordered_stream(inputs.deliveries())
    start_ingestion(stream, sandbox.loader, sandbox.checkpoint).awaitTermination()
    files_before = compaction.count_files(sandbox.dataset)
    compaction.compact_tables(sandbox.dataset, target_bytes)
    file_stats = [
        {
            "table_name": name,
            "column_count": len(sandbox.dataset.tables[name].columns),
            "files_before": files_before[name],
            "files_after": files_after,
        }
        for name, files_after in compaction.count_files(sandbox.dataset).items()
    ]
    schema = (
        "table_name STRING, column_count INT, files_before BIGINT, files_after BIGINT"
    )
    row_stats = (
        sandbox.outcomes()
        .filter("outcome = 'landed'")
        .groupBy("table_name")
        .agg(
            count("*").alias("table_rows"),
            count_distinct("seq").alias("distinct_seqs"),
            F.sum("filled_columns").alias("filled_cells"),
        )
    )
    return row_stats.join(
        create_local_df(spark, file_stats, schema), "table_name"
    ).select(
        "table_name",
        "table_rows",
        "distinct_seqs",
        "column_count",
        "filled_cells",
        "files_before",
        "files_after",
    )


def union_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load all messages, then union all tables into a per-player event timeline."""
    sandbox = _loaded(Inputs(spark, folder))
    events = read_landed_rows(sandbox.dataset, gameplay.TIMELINE_COLUMNS).selectExpr(
        "_seq AS seq", "_metadata.table_name", *gameplay.TIMELINE_COLUMNS
    )
    return gameplay.player_timeline(events)
