"""Redrive dead letters through the ingestion pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from driftdock.operators.dead_letters import parse_dead_letters, rebuild_messages
from driftdock.plans.loader import Loader
from driftdock.reports.written import outcomes
from driftdock.runtime.folders import Folder, safe_name
from driftdock.runtime.frames import cached, read_folders
from driftdock.sources.messages import LETTER_DELIVERY_SCHEMA

_RUN_PREFIX = "redrive-"


def redrive(
    loader: Loader, deliveries: DataFrame, quarantine: Folder, run_name: str
) -> None:
    """Load the dead letters that the current schemas accept, using ``letter_id`` as ``seq``.

    Those that fail again go to the loader's dead-letter destination, and unreadable ones are
    written unchanged under ``quarantine``. Runs are idempotent. A run with a new name skips IDs
    that an earlier redrive loaded, so a dataset should only be redriven from a single topic or a
    single ``DeadLetters.as_deliveries``.
    """
    loaded = outcomes(loader.dataset, loader.dead_letters, _RUN_PREFIX).filter(
        "outcome = 'landed'"
    )
    pending = deliveries.join(
        loaded.selectExpr("seq AS letter_id"), "letter_id", "left_anti"
    )
    with cached(parse_dead_letters(pending)) as letters:
        unreadable_df = letters.filter("NOT is_readable").select(deliveries.columns)
        quarantine.publish(
            safe_name(run_name), lambda tmp: unreadable_df.write.parquet(tmp.path)
        )
        loader.load(rebuild_messages(letters), _RUN_PREFIX + run_name)


def read_unreadable(quarantine: Folder, run_name: str) -> DataFrame:
    """Read the dead letters that a run quarantined as unreadable."""
    folder = quarantine / safe_name(run_name)
    return read_folders(quarantine.spark, [folder], LETTER_DELIVERY_SCHEMA)


def read_redrive_outcomes(
    loader: Loader, deliveries: DataFrame, quarantine: Folder, run_name: str
) -> DataFrame:
    """Read the outcome of each processed dead letter from a completed run's outputs.

    ``outcome`` is ``landed``, the new rejection reason, or ``unreadable``.
    """
    retried = (
        outcomes(loader.dataset, loader.dead_letters, _RUN_PREFIX + run_name)
        .filter(col("batch") == _RUN_PREFIX + run_name)
        .selectExpr("seq AS letter_id", "table_name", "outcome")
    )
    old_reasons = parse_dead_letters(deliveries).selectExpr(
        "letter_id", "reason AS old_reason"
    )
    unreadable_df = read_unreadable(quarantine, run_name).selectExpr(
        "letter_id", "'unreadable' AS outcome"
    )
    return old_reasons.join(retried, "letter_id").unionByName(
        unreadable_df, allowMissingColumns=True
    )
