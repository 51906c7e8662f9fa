"""Command-line interface: ``python -m driftdock <job> ...``.

Locations can also be set through environment variables such as ``DRIFTDOCK_SOURCE`` and
``DRIFTDOCK_DATASET``. A non-empty argument takes precedence over the environment.
"""

import argparse
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from driftdock.functions.column_types import COLUMN_TYPES
from driftdock.functions.sql_text import to_ddl
from driftdock.operators.evolution import merge_schemas
from driftdock.operators.inference import parse_events, materialise_events
from driftdock.plans import compaction
from driftdock.plans.archive import load_archive
from driftdock.plans.daily import backfill_days
from driftdock.plans.erasure import erase_ids, folders_to_purge
from driftdock.plans.loader import Loader, load_into_database
from driftdock.plans.reconcile import reconcile
from driftdock.plans.redrive import redrive
from driftdock.plans.retype import retype_column
from driftdock.plans.tables import import_parquet, declare_tables
from driftdock.reports.schema_changes import plan_schema_changes
from driftdock.reports.written import outcomes
from driftdock.runtime.folders import Folder
from driftdock.runtime.frames import spread
from driftdock.runtime.scratch import scratch_space
from driftdock.runtime.session import build_session
from driftdock.sources.inputs import COLUMN_LIST_SCHEMA
from driftdock.sources.messages import LETTER_DELIVERY_SCHEMA, MESSAGE_SCHEMA, Source
from driftdock.storage.dataset import Dataset
from driftdock.storage.dead_letters import DeadLetters
from driftdock.streaming.ingest import (
    start_archiving,
    start_forwarding,
    start_ingestion,
)

ENVIRONMENT_PREFIX = "DRIFTDOCK_"

_LOCATION_OPTIONS = {
    "source": "path or topic to read",
    "dataset": "root folder of the dataset",
    "dead_letters": "folder for rejected messages",
    "checkpoint": "folder in which the stream records its progress",
    "output": "folder to write",
}
_LOAD_LOCATIONS = ("source", "dataset", "dead_letters")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job."""
    options = parse_arguments(argv, os.environ)
    spark = build_session()
    with scratch_space(spark):
        options.job(spark, options)


def parse_arguments(
    argv: Sequence[str] | None, environment: Mapping[str, str]
) -> argparse.Namespace:
    """Parse the job and its options, reading missing or empty locations from the environment."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    for location in options.places:
        env_var = ENVIRONMENT_PREFIX + location.upper()
        setattr(
            options, location, getattr(options, location) or environment.get(env_var)
        )
        if not getattr(options, location):
            parser.error(f"give {_flag(location)} or set {env_var}")
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="driftdock", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, places=locations)
        _add_common_options(subparser, locations)
        return subparser

    stream_parser = add_command("stream", _stream, *_LOAD_LOCATIONS, "checkpoint")
    stream_parser.add_argument(
        "--drop-redeliveries", action="store_true", help="load each message once"
    )
    day_parser = add_command("day", _run_daily_load, *_LOAD_LOCATIONS)
    day_parser.add_argument(
        "days", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    batch_parser = add_command("batch", _batch, *_LOAD_LOCATIONS)
    files_parser = add_command("files", _run_file_load, *_LOAD_LOCATIONS)
    redrive_parser = add_command("redrive", _run_redrive, *_LOAD_LOCATIONS, "output")
    redrive_parser.add_argument(
        "--own", action="store_true", help="the source is a dead-letter folder"
    )
    into_parser = add_command("into", _run_load_into, "source", "dead_letters")
    into_parser.add_argument("database", help="an existing database of the catalog")
    for subparser in (batch_parser, files_parser, redrive_parser, into_parser):
        subparser.add_argument(
            "name", help="names the run; repeating a name changes nothing"
        )

    add_command("archive", _run_archive, "source", "output", "checkpoint")
    forward_parser = add_command("forward", _run_forward, "dead_letters", "checkpoint")
    forward_parser.add_argument(
        "sink_format", help="Spark format of the sink, such as kafka"
    )
    forward_parser.add_argument(
        "sink_options", nargs="*", metavar="KEY=VALUE", help="writer option"
    )
    add_command("plan", _plan, "source", "dataset")
    add_command("audit", _run_audit, *_LOAD_LOCATIONS, "output")
    add_command("declare", _run_declare, "source", "dataset")
    add_command("adopt", _run_adopt, "source", "dataset").add_argument("table")
    add_command("register", _run_register, "dataset")
    retype_parser = add_command("retype", _run_retype, "dataset")
    retype_parser.add_argument("table")
    retype_parser.add_argument("column")
    retype_parser.add_argument("type", choices=COLUMN_TYPES)
    erase_parser = add_command("erase", _run_erase, *_LOAD_LOCATIONS)
    erase_parser.add_argument(
        "id_column", help="holds the ids, in the source and in the tables"
    )
    compact_parser = add_command("compact", _run_compact, "dataset")
    compact_parser.add_argument(
        "--target-bytes", type=int, default=compaction.DEFAULT_TARGET_BYTES
    )
    return parser


def _add_common_options(
    parser: argparse.ArgumentParser, locations: Sequence[str]
) -> None:
    add_option = parser.add_argument
    for location in locations:
        add_option(_flag(location), help=_LOCATION_OPTIONS[location])
    if "source" in locations:
        add_option("--format", default="parquet", help="Spark format of the source")
        add_option(
            "--option",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="reader option",
        )
        add_option("--id-header", help="Kafka header that holds a message's id")
    if "dataset" in locations:
        add_option(
            "--database",
            help="catalog database of the tables; by default the folder's name",
        )
    if "dead_letters" in locations:
        add_option(
            "--letter-format", default="json", help="Spark format of the dead letters"
        )
    if set(_LOAD_LOCATIONS) <= set(locations):
        add_option(
            "--frozen", action="store_true", help="create no table and add no column"
        )
        add_option(
            "--repair",
            action="store_true",
            help="flatten objects, drop nulls, convert epochs",
        )
    if "checkpoint" in locations:
        add_option(
            "--every", type=float, default=60, help="seconds between micro-batches"
        )
        add_option(
            "--drain",
            action="store_true",
            help="stop when all that is there has been read",
        )


def _flag(location: str) -> str:
    return f"--{location.replace('_', '-')}"


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _build_source(options: argparse.Namespace, schema: str = MESSAGE_SCHEMA) -> Source:
    reader_options = _parse_key_value_pairs(options.option)
    return Source(
        options.source, options.format, reader_options, schema, options.id_header
    )


def _read_messages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spread(_build_source(options).read(spark), "seq")


def _build_dataset(spark: SparkSession, options: argparse.Namespace) -> Dataset:
    return Dataset(spark, options.dataset, options.database)


def _build_loader(spark: SparkSession, options: argparse.Namespace) -> Loader:
    dead_letters = DeadLetters(spark, options.dead_letters, options.letter_format)
    return Loader(
        _build_dataset(spark, options), dead_letters, not options.frozen, options.repair
    )


def _get_trigger_interval(options: argparse.Namespace) -> timedelta | None:
    return None if options.drain else timedelta(seconds=options.every)


def _print_as_json(df: DataFrame) -> None:
    for row in df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(row[0])


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a stream of messages, resuming from its checkpoint."""
    messages_df = _build_source(options).stream(spark)
    loader = _build_loader(spark, options)
    start_ingestion(
        messages_df,
        loader,
        options.checkpoint,
        _get_trigger_interval(options),
        options.drop_redeliveries,
    ).awaitTermination()


def _batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all messages from the source as one batch."""
    _build_loader(spark, options).load(_read_messages(spark, options), options.name)


def _run_load_into(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load all messages as one batch into the tables of an externally created database."""
    dead_letters = DeadLetters(spark, options.dead_letters, options.letter_format)
    load_into_database(
        _read_messages(spark, options), options.database, dead_letters, options.name
    )


def _run_daily_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the messages published on the given UTC days, with one run per day."""
    backfill_days(
        _build_loader(spark, options), _read_messages(spark, options), options.days
    )


def _run_file_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder of JSON Lines files in the current or legacy envelope format."""
    load_archive(_build_loader(spark, options), options.source, options.name)


def _run_redrive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess dead letters, quarantining unreadable ones in the output folder."""
    if options.own:
        unfinished_labels = _build_dataset(spark, options).labels(finished=False)
        dead_letters = DeadLetters(spark, options.source, options.letter_format)
        deliveries_df = dead_letters.as_deliveries(
            lambda label: label not in unfinished_labels
        )
    else:
        deliveries_df = _build_source(options, LETTER_DELIVERY_SCHEMA).read(spark)
    redrive(
        _build_loader(spark, options),
        deliveries_df,
        Folder(spark, options.output),
        options.name,
    )


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive a stream's raw messages for later replay."""
    messages_df = _build_source(options).stream(spark)
    query = start_archiving(
        messages_df, options.output, options.checkpoint, _get_trigger_interval(options)
    )
    query.awaitTermination()


def _run_forward(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forward dead letters to a topic or another sink as they are written."""
    dead_letters = DeadLetters(spark, options.dead_letters, options.letter_format)
    sink = (options.sink_format, _parse_key_value_pairs(options.sink_options))
    start_forwarding(
        dead_letters, *sink, options.checkpoint, _get_trigger_interval(options)
    ).awaitTermination()


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the changes that loading the messages would make (dry run)."""
    events = materialise_events(parse_events(_read_messages(spark, options)))
    schemas = merge_schemas(events, _build_dataset(spark, options).schemas())
    _print_as_json(plan_schema_changes(events, schemas).orderBy("table_name"))


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print counts of missing and duplicate messages, and list them in the output folder."""
    loader = _build_loader(spark, options)
    outcomes_df = outcomes(loader.dataset, loader.dead_letters)
    audit_df = reconcile(_read_messages(spark, options), outcomes_df, options.output)
    _print_as_json(audit_df.orderBy("publish_day", "table_name"))


def _run_declare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the tables and columns defined in a column list."""
    declare_tables(
        _build_dataset(spark, options),
        _build_source(options, COLUMN_LIST_SCHEMA).read(spark),
    )


def _run_adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import existing Parquet data into a declared table."""
    import_parquet(_build_dataset(spark, options), options.table, options.source)


def _run_register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sync the catalog with the dataset."""
    _build_dataset(spark, options).register()


def _run_retype(spark: SparkSession, options: argparse.Namespace) -> None:
    """Change a column's type and cast its stored values, aborting if any cannot be cast."""
    dataset = _build_dataset(spark, options)
    if incompatible_count := retype_column(
        dataset, options.table, options.column, options.type
    ):
        raise SystemExit(
            f"refused: {incompatible_count} stored values do not fit {options.type}"
        )


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase the ids listed in the source, then print counts and the folders to delete manually."""
    loader = _build_loader(spark, options)
    dataset = loader.dataset
    dead_letters = loader.dead_letters
    ids_df = _build_source(options, to_ddl({options.id_column: "string"})).read(spark)
    report_df = erase_ids(dataset, dead_letters, options.id_column, ids_df)
    _print_as_json(report_df.orderBy("store", "table_name"))
    for folder in folders_to_purge(dataset, dead_letters):
        print(folder)


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files and print the folders that are no longer part of any table."""
    dataset = _build_dataset(spark, options)
    compaction.compact_tables(dataset, options.target_bytes)
    for folder in compaction.retired_folders(dataset):
        print(folder)
