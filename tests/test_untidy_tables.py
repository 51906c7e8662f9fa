"""Test the core queries on sample tables with nulls, duplicate rows and duplicate keys."""

import pytest

from tests import (
    test_erasure,
    test_load_queries,
    test_message_queries,
    test_verdict_queries,
)


@pytest.mark.parametrize(
    "comparison",
    [
        test_message_queries.test_unwrap_data,
        test_message_queries.test_infer_event_schema,
        test_verdict_queries.test_merge_schemas,
        test_verdict_queries.test_coerce_values,
        test_verdict_queries.test_dead_letter_records,
        test_load_queries.test_ingest_into_stored_tables,
        test_erasure.test_erase_players,
    ],
)
def test_query_matches_model_on_dirty_data(spark, untidy, comparison):
    comparison(spark, untidy)
