"""Erase the records of given user IDs from a dataset's tables and dead letters."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from driftdock.functions.sql_text import is_one_of, quoted
from driftdock.operators.envelope import ENVELOPE_ERRORS
from driftdock.operators.mentions import IdList
from driftdock.plans.compaction import retired_folders
from driftdock.runtime.actions import run_concurrently
from driftdock.runtime.frames import read_folders, union_all
from driftdock.runtime.scratch import checkpoint, shared_folder, stored
from driftdock.storage.dataset import Dataset
from driftdock.storage.dead_letters import DeadLetters
from driftdock.storage.table import file_schema

_IS_RAW = is_one_of("letter.error.reason", ENVELOPE_ERRORS)

# Dead letters with identical content match the same IDs, so deduplicate before searching.
_CONTENT_KEY = f"sha2(STRING({_IS_RAW}) || letter.data, 256)"


def erase_ids(
    dataset: Dataset, dead_letters: DeadLetters, id_column: str, ids: DataFrame
) -> DataFrame:
    """Logically delete all rows and dead letters matching ``ids``, a single-column DataFrame.

    A row matches if its table has a string column ``id_column`` whose value is one of the IDs. A
    dead letter matches if its record does, or if its raw message contains an ID; see ``IdList``.
    Returns ``rows_before`` and ``rows_after`` (read back from storage) for each ``store`` and
    ``table_name`` that had rows.

    Only folders containing an ID are rewritten. Table changes commit in one journal entry and each
    dead-letter batch in one rename, so an interrupted erasure can be completed by rerunning it.
    Stop the loaders first: rows in uncommitted batches are not searched.

    No files are deleted. Erased data remains on disk until the owner removes the
    ``folders_to_purge`` and the source files of any imported rows.
    """
    id_list = IdList(ids)
    counts_before = checkpoint(_count_rows(dataset, dead_letters))
    _erase_rows(dataset, id_column.lower(), id_list)
    _erase_letters(dead_letters, id_column, id_list)
    counts = counts_before.withColumnRenamed("count", "before").unionByName(
        _count_rows(dataset, dead_letters), allowMissingColumns=True
    )
    return counts.groupBy("store", "table_name").agg(
        F.sum("before").alias("rows_before"),
        zeroifnull(F.sum("count")).alias("rows_after"),
    )


def folders_to_purge(dataset: Dataset, dead_letters: DeadLetters) -> list[str]:
    """List unreferenced folders that may contain erased data. Call only while no job is writing.

    Includes replaced folders and orphaned segments from interrupted jobs. Rerunning a load
    rewrites its segments.
    """
    uncommitted_labels = dataset.labels(finished=False)
    orphaned_paths = (
        (table.folder / label).path
        for table in dataset.tables.values()
        for label in sorted(uncommitted_labels.intersection(table.folder.names()))
    )
    return [*retired_folders(dataset), *orphaned_paths, *dead_letters.retired_folders()]


def _erase_rows(dataset: Dataset, id_column: str, id_list: IdList) -> None:
    id_expr = col(quoted(id_column))
    candidate_dfs = {
        name: dataset.table(name).select("_batch", id_expr)
        for name, table in list(dataset.tables.items())
        if table.segments and table.column_types.get(id_column) == "string"
    }

    def find_matching_segments(df: DataFrame) -> list[str]:
        labels = id_list.only(df, id_expr).select("_batch").distinct()
        return [label for (label,) in labels.collect()]

    searches = (partial(find_matching_segments, df) for df in candidate_dfs.values())
    matches = zip(candidate_dfs, run_concurrently(dataset.spark, searches))
    affected = {name: labels for name, labels in matches if labels}
    if not affected:
        return
    batch = dataset.begin(f"erase-{uuid4().hex}")

    def rewrite_segments(name: str) -> None:
        table = dataset.tables[name]
        folders = table.segments_holding(affected[name])
        df = read_folders(dataset.spark, folders, file_schema(table.column_types))
        dataset.write_segment(batch, name, id_list.without(df, id_expr))

    run_concurrently(
        dataset.spark, (partial(rewrite_segments, name) for name in affected)
    )
    dataset.finish(batch, written=affected, replaced=affected)


def _erase_letters(dead_letters: DeadLetters, id_column: str, id_list: IdList) -> None:
    spark = dead_letters.folder.spark
    content_key = expr(_CONTENT_KEY)
    letters = dead_letters.read_labelled()
    contents = letters.selectExpr(
        f"{_CONTENT_KEY} key", f"{_IS_RAW} is_raw", "letter.data text"
    )
    with shared_folder(spark).temporary_child("letters") as temp_folder:
        texts = stored(contents.distinct(), temp_folder)
        record_matches = id_list.in_records(texts.filter("NOT is_raw"), id_column)
        keys_to_erase = IdList(
            record_matches.union(id_list.in_texts(texts.filter("is_raw")))
        )
    affected = (
        keys_to_erase.only(letters, content_key).select("label").distinct().collect()
    )
    erase = partial(keys_to_erase.without, value=content_key)
    run_concurrently(
        spark, (partial(dead_letters.revise, label, erase) for (label,) in affected)
    )


def _count_rows(dataset: Dataset, dead_letters: DeadLetters) -> DataFrame:
    dataset.refresh()
    letters_df = dead_letters.read().selectExpr(
        "'dead_letters' store", "letter.table table_name"
    )
    table_dfs = (
        read_folders(dataset.spark, table.segments.values(), file_schema({})).select(
            lit("tables").alias("store"), lit(name).alias("table_name")
        )
        for name, table in dataset.tables.items()
        if table.segments
    )
    return union_all([letters_df, *table_dfs]).groupBy("store", "table_name").count()
