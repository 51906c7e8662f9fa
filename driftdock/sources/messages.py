"""Read messages from a broker or from files of stored deliveries.

Ingestion requires only two columns: ``payload``, the raw bytes, and ``seq``, a unique sequence
number that defines delivery order and is stable across reads.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nullif

MESSAGE_SCHEMA = (
    "seq BIGINT, message_id BIGINT, publish_time TIMESTAMP, publisher_id BIGINT, "
    "payload BINARY, attributes MAP<STRING, STRING>"
)
MESSAGE_WITH_HEADERS_SCHEMA = (
    "seq BIGINT, publish_time TIMESTAMP, payload BINARY, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
LETTER_DELIVERY_SCHEMA = "letter_id BIGINT, publish_time TIMESTAMP, payload STRING"

_MAX_KAFKA_PARTITIONS = 2**16
_MICRO_BATCH_BYTES_PER_CORE = 512 * 2**20


@dataclass(frozen=True)
class Source:
    """A message source: a path in a Spark file format, or a Kafka topic.

    ``options`` are passed to the Spark reader, for example ``maxFilesPerTrigger`` or
    ``kafka.bootstrap.servers``. Files are read with the declared ``schema``, without inference.
    ``id_header`` names the Kafka header that holds the publisher's message ID.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str = MESSAGE_SCHEMA
    id_header: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently available messages as a batch DataFrame."""
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and future messages as a streaming DataFrame."""
        return self._load(spark.readStream)

    def _load(self, reader) -> DataFrame:
        reader = reader.format(self.format).options(**self.options)
        if self.format == "kafka":
            kafka_df = reader.options(
                subscribe=self.location, includeHeaders="true"
            ).load()
            return messages_from_kafka(kafka_df, self.id_header)
        return reader.schema(self.schema).load(self.location)


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input file bytes per micro-batch for this cluster."""
    return _MICRO_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def with_header_attributes(df: DataFrame, id_header: str | None) -> DataFrame:
    """Convert binary ``headers`` to ``attributes`` and extract ``message_id`` from ``id_header``.

    Values are decoded as UTF-8, like payloads. Null keys are skipped, and duplicate keys keep their
    last value. ``message_id`` is a string, or null if the header is missing, null or empty.
    """
    attributes_expr = """aggregate(
        filter(coalesce(headers, array()), header -> header.key IS NOT NULL),
        CAST(map() AS MAP<STRING, STRING>),
        (so_far, header) -> map_concat(
            map_filter(so_far, (name, text) -> name != header.key),
            map(header.key, make_valid_utf8(CAST(header.value AS STRING)))
        )
    )"""
    decoded_df = df.withColumn("attributes", expr(attributes_expr)).drop("headers")
    if id_header is None:
        return decoded_df.withColumn("message_id", lit(None).cast("bigint"))
    return decoded_df.withColumn(
        "message_id", nullif(col("attributes")[id_header], lit(""))
    )


def messages_from_kafka(kafka_df: DataFrame, id_header: str | None = None) -> DataFrame:
    """Map records from one Kafka topic to the message columns, preserving per-partition order.

    Kafka has no message IDs, so without an ``id_header`` no record is treated as a redelivery.
    """
    return with_header_attributes(kafka_df, id_header).selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS seq",
        "message_id",
        "timestamp AS publish_time",
        "CAST(NULL AS BIGINT) AS publisher_id",
        "value AS payload",
        """map_concat(attributes, map_filter(
            map('topic', topic, 'key', make_valid_utf8(CAST(key AS STRING))),
            (name, text) -> NOT map_contains_key(attributes, name)
        )) AS attributes""",
    )
