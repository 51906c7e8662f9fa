"""Reports on rejected messages and their root causes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from driftdock.functions.json_values import as_array, json_kind, as_map
from driftdock.functions.sql_text import literal
from driftdock.operators.envelope import decode_payload
from driftdock.operators.parsing import get_json_path, parse_json
from driftdock.runtime.frames import broadcast_if_small
from driftdock.runtime.scratch import checkpoint, checkpoint_with_metrics


def sample_rejected_messages(
    validated_events: DataFrame, messages: DataFrame, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_group`` rejected messages for every table and reason, however rare.

    Rows with the lowest hash of ``seed`` and ``seq`` are selected, so the sample is independent of
    input order and partitioning. Each task emits only its local top rows per group, and payloads
    are fetched only for the sampled messages.
    """
    rejected = checkpoint(
        validated_events.filter("NOT accepted").selectExpr(
            "struct(table_name, reason) AS kind", "seq"
        )
    )
    hash_rank = (
        f"row_number() OVER (PARTITION BY kind ORDER BY xxhash64({seed}L, seq), seq)"
    )
    top_ranked = rejected.selectExpr("*", f"{hash_rank} AS lot").filter(
        col("lot") <= per_group
    )
    group_sizes = rejected.groupBy("kind").agg(count("*").alias("group_size"))
    samples = top_ranked.join(group_sizes, "kind").selectExpr(
        "kind.*",
        "row_number() OVER (PARTITION BY kind ORDER BY seq) AS pick",
        "group_size",
        "seq",
    )
    # Measure the sample first so it can be broadcast; otherwise the join shuffles every payload.
    samples, metrics = checkpoint_with_metrics(
        samples,
        size="coalesce(sum(octet_length(concat_ws('', table_name, reason)) + 64), 0)",
    )
    payloads = messages.select("seq", "payload")
    with_payloads = payloads.join(broadcast_if_small(samples, metrics["size"]), "seq")
    return decode_payload(with_payloads).select(*samples.columns, "message")


def triage_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count parsed dead letters by table, reason and field to help prioritise fixes."""
    groups, metrics = checkpoint_with_metrics(
        dead_letters.groupBy("table_name", "reason", "location").agg(
            count("*").alias("letter_count"),
            F.min("publish_time").alias("first_time"),
            F.max("publish_time").alias("last_time"),
            F.min("letter_id").alias("example_letter_id"),
        ),
        letters="coalesce(sum(letter_count), 1)",
    )
    return groups.selectExpr(
        "table_name",
        "reason",
        "location",
        "letter_count",
        f"letter_count / {metrics['letters']}L AS share",
        "first_time",
        "last_time",
        "example_letter_id",
    )


def cluster_dead_letters(
    dead_letters: DataFrame, min_field_share: float = 0.25
) -> DataFrame:
    """Assign each parsed dead letter to a cluster by likely root cause.

    The invalid content is normalised to a ``symptom``, a pattern with the variable parts masked,
    such as ``text 9999-99-99a99:99:99a`` or ``cut off``. Dead letters with the same reason and
    symptom form a cluster. A ``field`` that accounts for at least ``min_field_share`` of a cluster
    is split into its own cluster; errors that are not specific to a field stay in one cluster with
    the field ``*``. The cluster ID is its minimum ``letter_id``.
    """
    with_symptoms = checkpoint(
        _with_symptom(dead_letters).selectExpr(
            "letter_id",
            "publish_time",
            "table_name",
            "reason",
            "symptom",
            "coalesce(location, '*') AS location",
        )
    )
    field_share = "letters / sum(letters) OVER (PARTITION BY reason, symptom)"
    cluster_window = "OVER (PARTITION BY reason, symptom, field)"
    clusters = (
        with_symptoms.groupBy("reason", "symptom", "location")
        .agg(count("*").alias("letters"), F.min("letter_id").alias("first_id"))
        .selectExpr(
            "*", f"IF({field_share} >= {min_field_share}D, location, '*') AS field"
        )
        .selectExpr(
            "reason",
            "symptom",
            "location",
            "field",
            f"min(first_id) {cluster_window} AS cluster_id",
            f"sum(letters) {cluster_window} AS cluster_size",
        )
    )
    return with_symptoms.join(clusters, ["reason", "symptom", "location"]).select(
        "letter_id",
        "publish_time",
        "table_name",
        "cluster_id",
        "cluster_size",
        "reason",
        "symptom",
        "field",
    )


def _with_symptom(dead_letters: DataFrame) -> DataFrame:
    with_content = dead_letters.selectExpr(
        "*", "IF(is_readable, data, payload) AS evidence"
    )
    parsed = parse_json(with_content, "evidence", "sent")
    is_failing_key = """CASE reason
        WHEN 'bad_table_name' THEN key = 'table_name'
        WHEN 'bad_data' THEN key = 'data'
        ELSE lower(key) = lower(location)
    END"""
    invalid_value = (
        f"get(map_values(map_filter(members, (key, value) -> {is_failing_key})), 0)"
    )
    keys_symptom = "'keys ' || array_join(map_keys(members), ',')"
    symptom = f"""CASE
        WHEN members IS NULL THEN {_text_symptom("evidence", get_json_path("sent"))}
        WHEN reason IN ('unknown_column', 'bad_column_name')
            THEN concat_ws(' ', 'name', regexp_replace(location, '[0-9]+', '9'))
        WHEN reason = 'unknown_table' THEN concat_ws(' ', 'name', table_name)
        WHEN culprit IS NOT NULL THEN {_value_symptom("culprit")}
        WHEN reason IN ('unreadable', 'bad_table_name', 'bad_data') THEN {keys_symptom}
        ELSE 'no visible fault'
    END"""
    return (
        parsed.selectExpr("*", f"{as_map(get_json_path('sent'))} AS members")
        .selectExpr("*", f"{invalid_value} AS culprit")
        .selectExpr("*", f"{symptom} AS symptom")
    )


def _text_symptom(text: str, parsed_json: str) -> str:
    """Build a SQL expression that classifies why ``text`` is not a JSON object.

    Relies on Spark's older JSON functions tolerating duplicate keys.
    """
    return f"""CASE
        WHEN {text} IS NULL THEN 'no content'
        WHEN NOT {text} RLIKE {literal(r"\S")} THEN 'blank'
        WHEN {parsed_json} IS NOT NULL THEN 'a bare JSON ' || {json_kind(parsed_json)}
        WHEN json_object_keys({text}) IS NOT NULL THEN 'repeated key or trailing text'
        WHEN {text} RLIKE {literal(r'^\s*[{]\s*("|$)')} THEN 'cut off'
        WHEN {text} RLIKE {literal(r"^\s*[{]")} THEN 'relaxed syntax'
        ELSE 'not JSON'
    END"""


def _value_symptom(value: str) -> str:
    """Build a SQL expression that reduces ``value`` to a masked pattern.

    Strings keep their punctuation, and timestamps also keep their digit positions.
    """
    text = f"CAST({value} AS STRING)"
    first_element_type = json_kind(f"get({as_array(value)}, 0)")
    masked_letters = f"regexp_replace({text}, '[A-Za-z_]++(?: [A-Za-z_]++)*+', 'a')"
    timestamp_pattern = f"regexp_replace({masked_letters}, '[0-9]', '9')"
    masked_words = (
        f"regexp_replace({text}, '[A-Za-z_][A-Za-z0-9_]*+(?: [A-Za-z0-9_]++)*+', 'a')"
    )
    return f"""CASE {json_kind(value)}
        WHEN 'array' THEN coalesce('array starting with ' || {first_element_type}, 'empty array')
        WHEN 'string' THEN CASE
            WHEN {text} = '' THEN 'empty text'
            WHEN startswith({text}, '{{') THEN 'JSON inside a text'
            WHEN reason = 'bad_timestamp' THEN 'text ' || {timestamp_pattern}
            ELSE 'text ' || regexp_replace({masked_words}, '[0-9]+', '9')
        END
        ELSE {json_kind(value)}
    END"""
