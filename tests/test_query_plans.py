"""Check physical query plans for scalability regressions."""

import re
from datetime import date

import pytest

from driftdock.operators import inference
from driftdock.operators.routing import match_with_schema_evolution
from driftdock.operators.schemas import empty_schemas
from driftdock.plans.daily import filter_by_publish_day
from driftdock.queries import messages, reports, verdicts
from driftdock.reports.rejections import sample_rejected_messages
from driftdock.runtime.scratch import scratch_space, stored
from driftdock.sources.inputs import Inputs
from tests.support import get_physical_plan, session_settings


def extract_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


# Every message is parsed once. The plan also has three fallback parses that run only on messages
# exceeding the parser's limits, plus one per use of the few values that need reparsing
# (`second_looks`).
@pytest.mark.parametrize(
    ("query", "second_looks"),
    [
        (messages.explode_fields, 0),
        (messages.infer_event_schema, 0),
        (verdicts.coerce_values, 1),
        (verdicts.split_failed_rows, 1),
        (verdicts.to_typed_rows, 3),
        (reports.approx_active_players, 0),
        (reports.drift_by_app_version, 0),
        (reports.find_blocked_fields, 0),
        (reports.profile_fields, 0),
        (reports.publisher_scorecard, 1),
    ],
)
def test_query_avoids_redundant_parsing_python_udfs_and_single_partition(
    spark, sample, query, second_looks, monkeypatch
):
    plans = []

    def capture_plan_and_store(df, folder):
        plans.append(get_physical_plan(df))
        return stored(df, folder)

    monkeypatch.setattr(inference, "stored", capture_plan_and_store)
    plans.append(get_physical_plan(query(spark, sample.folder)))
    plan = "".join(plans)
    assert len(re.findall(r"from_json\(|parseJson\(", plan)) == 4 + second_looks
    assert "SinglePartition" not in plan and "attributes" not in plan
    assert not [
        node
        for node in extract_plan_nodes(plan)
        if re.search("Python|Pandas|Cartesian|Loop", node)
    ]


@pytest.mark.parametrize(
    "query",
    [
        verdicts.route_events,
        verdicts.detect_type_conflicts,
        reports.find_blocked_fields,
    ],
)
def test_routing_scratch_data_excludes_message_and_is_cleaned_up(spark, sample, query):
    with scratch_space(spark) as scratch_dir:
        assert query(spark, sample.folder).count() > 0
        (staging_dir,) = (scratch_dir / name for name in scratch_dir.names())
        assert "message" not in spark.read.parquet(staging_dir.path).columns
    assert not scratch_dir.exists()


def test_matched_events_do_not_embed_table_schema(spark, sample):
    matched_df = match_with_schema_evolution(
        Inputs(spark, sample.folder).events(), empty_schemas(spark)
    )
    assert [name for name, dtype in matched_df.dtypes if "<" in dtype] == [
        "fields",
        "unsettled",
    ]


def test_event_validation_uses_broadcast_join_without_shuffle(spark, sample):
    plan = get_physical_plan(verdicts.split_failed_rows(spark, sample.folder))
    assert (
        "BroadcastHashJoin" in extract_plan_nodes(plan)
        and "ENSURE_REQUIREMENTS" not in plan
    )


def test_publish_day_filter_is_pushed_down(spark, sample):
    plan = get_physical_plan(
        filter_by_publish_day(Inputs(spark, sample.folder).events(), date(2025, 3, 25))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(publish_time.*LessThan\(", plan
    )


def test_sampling_does_not_shuffle_payloads(spark):
    rejected_df = spark.range(100).selectExpr(
        "id AS seq",
        "STRING(NULL) AS table_name",
        "'malformed_json' AS reason",
        "false AS accepted",
    )
    messages_df = spark.range(100).selectExpr(
        "id AS seq", "BINARY(STRING(id)) AS payload"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sampled_df = sample_rejected_messages(rejected_df, messages_df)
        assert not re.search(
            r"\) Exchange\nInput.*payload", get_physical_plan(sampled_df)
        )
        rows = sampled_df.collect()
    assert len(rows) == 5 and all(row.message == str(row.seq) for row in rows)
