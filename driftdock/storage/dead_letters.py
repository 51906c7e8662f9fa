"""Dead-letter sink for rejected messages."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from driftdock.operators.dead_letters import (
    DEAD_LETTER_AS_JSON,
    DEAD_LETTER_TYPE,
    with_dead_letter,
)
from driftdock.runtime.folders import Folder
from driftdock.runtime.frames import read_folders
from driftdock.storage.table import ORIGIN_TYPE

LETTERS_SCHEMA = f"seq BIGINT, letter {DEAD_LETTER_TYPE}, origin {ORIGIN_TYPE}"


class DeadLetters:
    """A dead-letter store with one subfolder per batch.

    The default format is JSON Lines, ``{"seq": ..., "letter": {...}, "origin": {...}}``, with
    explicit nulls so that every record has all of its keys. Published batches are immutable. Each
    revision goes to a new folder, ``_revised/<label>/<number>``, and the latest takes precedence.
    """

    def __init__(
        self, spark: SparkSession, folder: str | Folder, file_format: str = "json"
    ):
        self.folder = Folder(spark, folder)
        self.file_format = file_format
        self._revised = self.folder / "_revised"

    def write(self, df: DataFrame, label: str) -> None:
        """Publish a batch's dead letters under its label, unless already published."""
        if not self._revisions(label):
            self.folder.publish(label, partial(self._save, df))

    def write_rejected(self, validated_df: DataFrame, label: str) -> None:
        """Publish a dead letter for each event that failed validation."""
        rejected_df = with_dead_letter(validated_df.filter("NOT accepted"))
        self.write(rejected_df.select("seq", "letter", "origin"), label)

    def read(self, label_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read the published dead letters, optionally filtered by batch label.

        A batch publishes its dead letters just before it commits, so the result may include
        uncommitted batches. Check the dataset to see which ones have committed.
        """
        versions = self._versions()
        return self._read(
            versions[label][-1] for label in filter(label_filter, versions)
        )

    def read_labelled(self) -> DataFrame:
        """Read all dead letters, each with the ``label`` it was published under."""
        df = self.read()
        path_parts = "reverse(split(_metadata.file_path, '/'))"
        folder_expr = f"IF(get({path_parts}, 3) = '{self._revised.name}', {path_parts}[2], {path_parts}[1])"
        label_expr = (
            f"url_decode(replace({folder_expr}, '+', '%2B'))"
            if df.inputFiles()
            else "''"
        )
        return df.selectExpr("*", f"{label_expr} AS label")

    def revise(self, label: str, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Atomically replace a batch's dead letters with the result of ``transform``.

        If a concurrent revision commits first, retry on top of it. Old files are retained.
        """

        def write_revision(current: Folder, staging: Folder) -> None:
            self._save(transform(self._read([current])), staging)

        while True:
            versions = [self.folder / label, *self._revisions(label)]
            if (self._revised / label).publish(
                f"{len(versions):06d}", partial(write_revision, versions[-1])
            ):
                return

    def retired_folders(self) -> list[str]:
        """Return the paths of superseded versions, for a retention job to delete."""
        superseded = (
            folder for versions in self._versions().values() for folder in versions[:-1]
        )
        return [folder.path for folder in superseded if folder.exists()]

    def stream(self) -> DataFrame:
        """Stream existing and future dead letters as originally published, ignoring revisions."""
        reader = self.folder.spark.readStream.format(self.file_format).schema(
            LETTERS_SCHEMA
        )
        # Skip underscore-prefixed subfolders, which hold in-progress writes and revisions.
        return reader.load(f"{self.folder}/[^_]*")

    def as_deliveries(
        self, label_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Return the records as dead-letter topic deliveries, for triage or redrive.

        ``letter_id`` is the message's ``seq``; ``publish_time`` is the file's modification time.
        """
        df = self.read(label_filter)
        written_at = "_metadata.file_modification_time" if df.inputFiles() else "NULL"
        return df.selectExpr(
            "seq AS letter_id",
            f"CAST({written_at} AS TIMESTAMP) AS publish_time",
            f"{DEAD_LETTER_AS_JSON} AS payload",
        )

    def _versions(self) -> dict[str, list[Folder]]:
        """Return each label's folders, oldest first. All but the latest may have been deleted."""
        published = {label: [self.folder / label] for label in self.folder.names()}
        revised = {label: self._revisions(label) for label in self._revised.names()}
        return published | {
            label: [self.folder / label, *revisions]
            for label, revisions in revised.items()
        }

    def _revisions(self, label: str) -> list[Folder]:
        latest = max(map(int, (self._revised / label).names()), default=0)
        return [
            self._revised / label / f"{revision:06d}"
            for revision in range(1, latest + 1)
        ]

    def _read(self, folders: Iterable[Folder]) -> DataFrame:
        return read_folders(
            self.folder.spark, folders, LETTERS_SCHEMA, self.file_format
        )

    def _save(self, df: DataFrame, folder: Folder) -> None:
        df.write.format(self.file_format).option("ignoreNullFields", "false").save(
            folder.path
        )
