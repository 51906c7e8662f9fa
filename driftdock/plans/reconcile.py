"""Reconcile a dataset against its source messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from driftdock.functions.times import utc_day
from driftdock.operators.envelope import decode_payload, extract_table_name
from driftdock.runtime.scratch import checkpoint


def reconcile(
    messages: DataFrame, written_df: DataFrame, discrepancies_path: str
) -> DataFrame:
    """Count missing, written-once and duplicated messages per publish day and table.

    ``written_df`` has a ``seq`` for every table row and dead letter. Missing and duplicated
    messages are written to the new folder ``discrepancies_path`` with their number of ``copies``.
    """
    received_df = extract_table_name(decode_payload(messages)).selectExpr(
        "seq", f"{utc_day('publish_time')} AS publish_day", "table_name"
    )
    write_counts = written_df.groupBy("seq").agg(count("*").alias("copies"))
    audit_df = checkpoint(
        received_df.join(write_counts, "seq", "left").fillna({"copies": 0})
    )
    audit_df.filter("copies != 1").write.parquet(discrepancies_path)
    return audit_df.groupBy("publish_day", "table_name").agg(
        count("*").alias("received"),
        count_if(col("copies") == 0).alias("missing"),
        count_if(col("copies") == 1).alias("written_once"),
        count_if(col("copies") > 1).alias("written_again"),
    )
