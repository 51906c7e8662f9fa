"""Compare Spark queries with their DuckDB SQL equivalents."""

import duckdb
import pytest

from driftdock.queries import loads, messages, reports, streams, verdicts
from driftdock.queries.sql import sql_for
from tests.support import assert_same_rows


@pytest.fixture
def database(sample):
    with duckdb.connect() as connection:
        for table in ("broker_messages", "catalog_columns"):
            connection.read_parquet(f"{sample.folder}/{table}.parquet").create_view(
                table
            )
        yield connection


def as_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.mark.parametrize(
    "query",
    [
        messages.extract_table_name,
        messages.parse_envelope,
        messages.infer_scalar_types,
        messages.infer_array_types,
        messages.infer_event_schema,
        verdicts.flag_existing_tables,
        verdicts.attach_table_schema,
        verdicts.compare_schemas,
        verdicts.diff_schemas,
        verdicts.merge_schemas,
        verdicts.detect_type_conflicts,
        verdicts.route_events,
        verdicts.split_failed_rows,
        loads.create_tables,
        loads.evolve_tables,
        streams.ingest_stream,
        streams.stream_late_deliveries,
        reports.signature_census,
    ],
)
def test_query_schema_and_rows_match_duckdb(spark, sample, database, query):
    expected = database.sql(sql_for(query.__name__)).to_arrow_table()
    actual = query(spark, sample.folder).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(as_tuples(actual), as_tuples(expected))
