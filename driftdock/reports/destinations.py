"""Reports on messages with a misspelt or missing destination table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, struct

from driftdock.operators.fields import explode_schema
from driftdock.operators.inference import filter_valid_events
from driftdock.runtime.scratch import checkpoint

# Additive smoothing pseudocount for keys never seen in a table's messages.
_SMOOTHING = 0.1


def find_mistyped_tables(
    events: DataFrame, schemas: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match unknown table names to the nearest known name within ``max_distance`` edits.

    ``known_share`` is the fraction of the unknown table's fields that exist in ``likely_table``.
    """
    unknown_tables = checkpoint(
        filter_valid_events(events.join(schemas, "table_name", "left_anti"))
        .groupBy("table_name", "fields")
        .count()
        .transform(explode_schema)
        .groupBy("table_name")
        .agg(
            expr("sum(IF(column_name = 'table_name', count, 0)) AS event_count"),
            collect_set("column_name").alias("names"),
        )
    )
    known_tables = schemas.selectExpr(
        "table_name AS likely_table", "columns.name AS known_names"
    )
    best_matches = (
        _similar_names(unknown_tables, known_tables, max_distance)
        .groupBy("table_name")
        .agg(F.min(struct("distance", "likely_table")).alias("best"))
        .select("table_name", "best.*")
    )
    return (
        unknown_tables.join(best_matches, "table_name")
        .join(known_tables, "likely_table")
        .selectExpr(
            "table_name",
            "likely_table",
            "distance",
            "event_count",
            "size(array_intersect(names, known_names)) / size(names) AS known_share",
        )
    )


def _similar_names(
    unknown_tables: DataFrame, known_tables: DataFrame, max_edits: int
) -> DataFrame:
    """Find all name pairs within a Levenshtein distance of ``max_edits``, without a cross join.

    Each known name is split into ``max_edits + 1`` segments. In any match, at least one segment is
    unchanged and shifted by at most ``max_edits`` positions, so joining on segments is sufficient.
    """
    segment_indexes = f"explode(sequence(0, {max_edits})) AS number"
    start = f"number * full_length DIV {max_edits + 1}"
    width = f"(number + 1) * full_length DIV {max_edits + 1} - {start}"
    segments = known_tables.selectExpr(
        "likely_table", "length(likely_table) AS full_length", segment_indexes
    ).selectExpr("*", f"substr(likely_table, INT({start} + 1), INT({width})) AS piece")
    lengths = (
        f"sequence(length(table_name) - {max_edits}, length(table_name) + {max_edits})"
    )
    probes = (
        unknown_tables.selectExpr("table_name", f"explode({lengths}) AS full_length")
        .selectExpr("*", segment_indexes)
        .selectExpr(
            "*",
            f"explode(sequence({start} - {max_edits}, {start} + {max_edits})) AS offset",
        )
        .filter("offset >= 0")
        .selectExpr("*", f"substr(table_name, INT(offset + 1), INT({width})) AS piece")
    )
    distance = f"levenshtein(table_name, likely_table, {max_edits}) AS distance"
    candidates = probes.join(segments, ["full_length", "number", "piece"])
    return candidates.selectExpr("table_name", "likely_table", distance).filter(
        "distance >= 0"
    )


def predict_missing_destination(envelopes: DataFrame) -> DataFrame:
    """Predict the destination table of each message that has data but no valid table name.

    The model is trained on the keys of all well-formed messages. A key set seen in training maps to
    its most frequent table; an unseen set is classified by naive Bayes over its individual keys.
    ``confidence`` is the estimated probability of a correct prediction. Results are deterministic.
    """
    keys = "array_sort(array_distinct(transform(sent_keys, key -> lower(key))))"
    # Count the training examples and select the unlabelled messages in a single pass.
    examples = checkpoint(
        envelopes.filter(
            "error IS NULL OR error = 'bad_table_name' AND members IS NOT NULL"
        )
        .selectExpr(
            "table_name",
            "map_keys(members) AS sent_keys",
            "IF(error IS NULL, NULL, seq) AS seq",
        )
        .groupBy("table_name", "sent_keys", "seq")
        .count()
        .selectExpr(
            "table_name", "seq", "count", f"array_remove({keys}, 'table_name') AS keys"
        )
    )
    training = examples.filter("seq IS NULL")
    unlabelled = examples.filter("seq IS NOT NULL")
    key_sets = unlabelled.select("keys").distinct()
    return (
        unlabelled.join(
            _predict_by_exact_key_set(training.join(key_sets, "keys", "left_semi")),
            "keys",
            "left",
        )
        .join(_predict_by_naive_bayes(training, key_sets), "keys", "left")
        .selectExpr("seq", "coalesce(recalled, inferred) AS prediction")
        .select("seq", "prediction.*")
    )


def _predict_by_exact_key_set(training: DataFrame) -> DataFrame:
    """Return each key set's most common table as ``recalled``, with Laplace-smoothed confidence."""
    table_counts = training.groupBy("keys", "table_name").agg(
        F.sum("count").alias("votes")
    )
    prediction = """struct(
        min_by(table_name, struct(-votes, table_name)) AS predicted_table,
        (max(votes) + 1) / (sum(votes) + 2) AS confidence
    )"""
    return table_counts.groupBy("keys").agg(expr(prediction).alias("recalled"))


def _predict_by_naive_bayes(training: DataFrame, key_sets: DataFrame) -> DataFrame:
    """Return each key set's most likely table as ``inferred``, using naive Bayes.

    Only tables that share a key with the set are scored, plus the highest-volume table as a
    fallback. Weights are decimals so that their sum does not depend on row order.
    """
    table_counts = training.groupBy("table_name").agg(F.sum("count").alias("messages"))
    key_counts = (
        training.selectExpr("table_name", "count", "explode(keys) AS key")
        .groupBy("table_name", "key")
        .agg(F.sum("count").alias("seen"))
    )
    # No well-formed message has an empty key, so it is a safe sentinel join key for the fallback.
    fallback = table_counts.selectExpr(
        "min_by(table_name, struct(-messages, table_name)) AS table_name",
        "'' AS key",
        "0L AS seen",
    )
    weight = f"CAST(ln(1 + seen / {_SMOOTHING}D) AS DECIMAL(18, 9))"
    base_score = f"ln(messages) + size(keys) * ln({_SMOOTHING}D / (messages + {2 * _SMOOTHING}D))"
    prediction = """struct(
        min_by(table_name, struct(-score, table_name)) AS predicted_table,
        1D / sum(CAST(exp(score - best_score) AS DECIMAL(18, 9))) AS confidence
    )"""
    return (
        key_sets.selectExpr("keys", "explode(array_append(keys, '')) AS key")
        .join(key_counts.union(fallback), "key")
        .groupBy("keys", "table_name")
        .agg(expr(f"sum({weight}) AS evidence"))
        .join(table_counts, "table_name")
        .selectExpr("keys", "table_name", f"{base_score} + evidence AS score")
        .selectExpr("*", "max(score) OVER (PARTITION BY keys) AS best_score")
        .groupBy("keys")
        .agg(expr(prediction).alias("inferred"))
    )
