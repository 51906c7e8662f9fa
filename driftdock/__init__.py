"""Ingest JSON events into typed Spark tables with schema inference and schema evolution."""

from driftdock.functions.times import TimeRule
from driftdock.plans.loader import Loader, load_into_database
from driftdock.runtime.actions import RetryPolicy
from driftdock.runtime.folders import Folder
from driftdock.runtime.scratch import scratch_space
from driftdock.runtime.session import build_session
from driftdock.sources.messages import Source
from driftdock.storage.dead_letters import DeadLetters
from driftdock.storage.live_database import LiveDatabase
from driftdock.streaming.ingest import start_ingestion

__all__ = [
    "DeadLetters",
    "Folder",
    "LiveDatabase",
    "Loader",
    "RetryPolicy",
    "Source",
    "TimeRule",
    "build_session",
    "load_into_database",
    "scratch_space",
    "start_ingestion",
]
