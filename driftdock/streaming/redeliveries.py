"""Deduplicate a message stream, no matter how late redeliveries arrive.

``dropDuplicates`` would keep an arbitrary delivery among duplicates in the same micro-batch.
Instead, the state store holds the minimum ``seq`` per ``message_id``. That is two numbers per
message, looked up by key, so the cost of a micro-batch does not grow with the history. A delivery
without a ``message_id`` is never a redelivery and adds no state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftdock.runtime.frames import broadcast_if_small
from driftdock.runtime.scratch import checkpoint_with_metrics


def with_first_seqs(deliveries: DataFrame) -> DataFrame:
    """Add a ``first_seq`` marker row to the stream for each message in a micro-batch."""
    with_ids = deliveries.filter("message_id IS NOT NULL")
    markers = with_ids.groupBy("message_id").agg(F.min("seq").alias("first_seq"))
    return deliveries.unionByName(markers.select("first_seq"), allowMissingColumns=True)


def all_deliveries(batch_df: DataFrame) -> DataFrame:
    """Return the deliveries in a ``with_first_seqs`` micro-batch, excluding marker rows."""
    return batch_df.filter("first_seq IS NULL").drop("first_seq")


def first_seqs(batch_df: DataFrame) -> DataFrame:
    """Return the earliest ``seq`` ever seen per message in a ``with_first_seqs`` micro-batch."""
    return batch_df.filter("first_seq IS NOT NULL").selectExpr("first_seq AS seq")


def flag_redeliveries(batch_df: DataFrame) -> DataFrame:
    """Return the deliveries in a ``with_first_seqs`` micro-batch with an ``is_redelivery`` flag.

    Only ``seq`` values are shuffled to find redeliveries. There are usually few enough to
    broadcast, which avoids shuffling the payloads.
    """
    seqs_with_ids = (
        all_deliveries(batch_df).filter("message_id IS NOT NULL").select("seq")
    )
    duplicate_seqs = seqs_with_ids.join(first_seqs(batch_df), "seq", "left_anti")
    duplicates, metrics = checkpoint_with_metrics(
        duplicate_seqs.selectExpr("seq", "true AS is_repeat"), size="32 * count(*)"
    )
    joined = all_deliveries(batch_df).join(
        broadcast_if_small(duplicates, metrics["size"]), "seq", "left"
    )
    return joined.selectExpr(
        "* EXCEPT (is_repeat)", "is_repeat IS TRUE AS is_redelivery"
    )


def first_deliveries(batch_df: DataFrame) -> DataFrame:
    """Return the deliveries in a ``with_first_seqs`` micro-batch, excluding redeliveries."""
    return flag_redeliveries(batch_df).filter("NOT is_redelivery").drop("is_redelivery")
