"""Ingestion from a broker that carries attributes and message ids as binary headers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from driftdock.functions.sql_text import to_ddl
from driftdock.operators.envelope import decode_payload, extract_table_name
from driftdock.plans.loader import Loader
from driftdock.runtime.folders import Folder
from driftdock.sources.messages import with_header_attributes
from driftdock.storage.stream_outputs import BatchLog
from driftdock.streaming.redeliveries import flag_redeliveries, with_first_seqs
from driftdock.streaming.runner import MicroBatch, for_each_batch

_DELIVERY_LOG_COLUMNS = {
    "seq": "bigint",
    "message_id": "string",
    "attributes": "map<string,string>",
    "is_redelivery": "boolean",
    "table_name": "string",
}


class HeaderIngestion:
    """Loads a stream, deduplicating on the message id in the ``id_header`` header.

    The first delivery of each id is loaded, as are all deliveries without an id. The
    ``deliveries`` log stores every delivery's headers as attributes. Redeliveries produce no row
    or dead letter, so the log also records their target table.
    """

    def __init__(self, folder: Folder, loader: Loader, id_header: str):
        self.loader = loader
        self.id_header = id_header
        self.checkpoint = folder / "checkpoint"
        self.deliveries = BatchLog(folder / "deliveries", to_ddl(_DELIVERY_LOG_COLUMNS))

    def start(
        self, deliveries: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume loading a stream that has ``seq``, ``payload`` and ``headers``."""
        self.loader.dataset.register()
        stream = with_first_seqs(with_header_attributes(deliveries, self.id_header))
        return for_each_batch(
            stream, self._load, self.checkpoint, interval, stateful=True
        )

    def _load(self, batch: MicroBatch) -> None:
        flagged = flag_redeliveries(batch.rows)
        self.loader.load(flagged.filter("NOT is_redelivery"), batch.name)
        masked = flagged.withColumn("payload", expr("IF(is_redelivery, payload, NULL)"))
        log_entries = extract_table_name(decode_payload(masked))
        self.deliveries.append(log_entries.select(*_DELIVERY_LOG_COLUMNS), batch.number)
