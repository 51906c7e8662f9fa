"""Scheduled loading: one run per UTC publish date."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from driftdock.functions.times import utc_day
from driftdock.plans.loader import Loader
from driftdock.plans.staging import StagedBatch
from driftdock.runtime.actions import run_concurrently
from driftdock.runtime.scratch import shared_folder

RUN_PREFIX = "day-"


def publish_days(messages: DataFrame) -> list[date]:
    """Return the distinct UTC publish dates of the messages, in ascending order."""
    days = messages.selectExpr(f"{utc_day('publish_time')} AS day").distinct()
    return sorted(row.day for row in days.collect())


def filter_by_publish_day(messages: DataFrame, day: date) -> DataFrame:
    """Filter messages to one UTC day, using a range predicate that allows Parquet data skipping."""
    start, end = (
        f"TIMESTAMP '{bound} 00:00:00Z'" for bound in (day, day + timedelta(days=1))
    )
    return messages.filter(f"publish_time >= {start} AND publish_time < {end}")


def split_at_day(messages: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    """Split messages into those published before a UTC day and those published on or after it."""
    is_before_cutoff = f"publish_time < TIMESTAMP '{day} 00:00:00Z'"
    return messages.filter(is_before_cutoff), messages.filter(f"NOT {is_before_cutoff}")


def load_day(loader: Loader, messages: DataFrame, day: date) -> None:
    """Load the messages published on a day, continuing from the state saved by earlier runs.

    Rerunning a completed day is a no-op, so wait for its late-arriving messages before running it.
    """
    loader.load(filter_by_publish_day(messages, day), _run_name(day))


def backfill_days(
    loader: Loader, messages: DataFrame, days: Iterable[date], max_concurrency: int = 7
) -> None:
    """Backfill several days, with the same result as calling ``load_day`` for each in date order.

    A run depends on the previous one only for its schemas. Runs therefore reopen the dataset and
    evolve the schemas sequentially, while up to ``max_concurrency`` parse and write in parallel.
    """
    for group in batched(sorted(set(days)), max_concurrency):
        loader.retry.run(partial(_load_days_concurrently, loader, messages, group))
    loader.dataset.register()


def _load_days_concurrently(
    loader: Loader, messages: DataFrame, days: Sequence[date]
) -> None:
    spark = loader.dataset.spark
    runs = [
        (loader.reopened(), _run_name(day), filter_by_publish_day(messages, day))
        for day in days
        if not loader.dataset.has_finished(_run_name(day))
    ]

    def begin_batches_in_order(
        staged_batches: Sequence[StagedBatch],
    ) -> Iterator[Callable[[], None]]:
        for (day_loader, name, _), staged in zip(runs, staged_batches):
            day_loader.begin(staged.shapes, name)
            yield partial(day_loader.land, staged, name)

    with shared_folder(spark).temporary_child("staged") as staging:
        stage_tasks = (
            partial(day_loader.stage, df, name, staging / name)
            for day_loader, name, df in runs
        )
        run_concurrently(
            spark, begin_batches_in_order(run_concurrently(spark, stage_tasks))
        )


def _run_name(day: date) -> str:
    return f"{RUN_PREFIX}{day}"
