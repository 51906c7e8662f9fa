"""An isolated sandbox for queries whose jobs write data."""

from pyspark.sql import DataFrame, SparkSession

from driftdock.plans.loader import Loader
from driftdock.plans.tables import declare_tables
from driftdock.reports.written import outcomes
from driftdock.runtime.scratch import new_work_folder
from driftdock.sources.replay import replay_in_order
from driftdock.storage.dataset import Dataset
from driftdock.storage.dead_letters import DeadLetters


class Sandbox:
    """A dataset and a dead-letter sink in a new work folder, with the given tables declared."""

    def __init__(self, spark: SparkSession, column_list: DataFrame | None = None):
        self.folder = new_work_folder(spark)
        self.checkpoint = self.folder / "checkpoint"
        self.dataset = Dataset(
            spark, self.folder / "dataset", database=self.folder.name
        )
        self.dead_letters = DeadLetters(spark, self.folder / "dead_letters")
        self.loader = Loader(self.dataset, self.dead_letters)
        if column_list is not None:
            declare_tables(self.dataset, column_list)

    def outcomes(self) -> DataFrame:
        """Read back the output, returning one row per loaded row or dead letter."""
        return outcomes(self.dataset, self.dead_letters)


def ordered_stream(df: DataFrame, order_by: str = "seq") -> DataFrame:
    """Replay stored deliveries as an ordered stream of several micro-batches."""
    spark = df.sparkSession
    return replay_in_order(df, order_by, new_work_folder(spark)).stream(spark)
