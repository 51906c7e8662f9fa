"""Sequentially numbered transaction log for a dataset."""

import json
from collections import deque
from collections.abc import Iterator

from driftdock.runtime.folders import Folder

_FILE_NAME = "entries.json"


class Journal:
    """An append-only log of small JSON entries that supports concurrent writers without locking.

    Each entry is stored in its own file. Every ``bundle_size`` entries are also copied into a
    single bundle file, so that long-running streams restart quickly.
    """

    def __init__(self, folder: Folder, bundle_size: int = 500):
        self.folder = folder
        self.bundle_size = bundle_size
        self.entries_read = 0
        self._latest: deque[dict] = deque(maxlen=bundle_size)

    def unread(self) -> Iterator[dict]:
        """Yield the entries appended by any writer since the last call."""
        while source := self._next_source():
            for entry in json.loads(source.read_text(_FILE_NAME)):
                self.entries_read += 1
                self._latest.append(entry)
                yield entry

    def try_append(self, entry: dict) -> bool:
        """Append an entry only if every existing entry has been read. Return True on success."""
        if self.entries_read and self.entries_read % self.bundle_size == 0:
            start_index = self.entries_read - self.bundle_size
            self._publish(
                _bundle_name(start_index, self.bundle_size), list(self._latest)
            )
        return self._publish(_bundle_name(self.entries_read, 1), [entry])

    def _next_source(self) -> Folder | None:
        sizes = [1] if self.entries_read % self.bundle_size else [self.bundle_size, 1]
        sources = (
            self.folder / _bundle_name(self.entries_read, size) for size in sizes
        )
        return next((source for source in sources if source.exists()), None)

    def _publish(self, name: str, entries: list[dict]) -> bool:
        text = json.dumps(entries)
        return self.folder.publish(
            name, lambda staging: staging.write_text(_FILE_NAME, text)
        )


def _bundle_name(start_index: int, count: int) -> str:
    return f"{start_index:012d}-{count}"
