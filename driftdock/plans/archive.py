"""Load uploaded JSON Lines files."""

from driftdock.operators.legacy import adapt_legacy_envelopes
from driftdock.plans.loader import Loader
from driftdock.runtime.frames import spread
from driftdock.sources.text_files import read_numbered_lines


def load_archive(loader: Loader, folder: str, batch_name: str) -> None:
    """Load a folder of JSON Lines files, in the current or legacy envelope format, as one batch.

    Lines are ordered by file name, then position. Blank lines are skipped, and a malformed line
    does not affect the others. Every row and dead letter retains its source file name.
    """
    lines = spread(read_numbered_lines(loader.dataset.spark, folder), "seq")
    loader.load(adapt_legacy_envelopes(lines, loader.time_rule), batch_name)
