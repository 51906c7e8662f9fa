"""Test loading into tables that are created with SQL and altered externally between runs."""

from dataclasses import replace
from uuid import uuid4

import pytest

from driftdock import DeadLetters, LiveDatabase, load_into_database
from driftdock.cli import main
from tests.support import (
    assert_same_rows,
    write_deliveries,
    envelope,
    create_messages_df,
    rows_of,
)


@pytest.fixture
def database(spark, work):
    name = f"live_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{work}/warehouse'")
    columns = "Score DOUBLE, born DATE, `not a key` INT, region STRING"
    spark.sql(
        f"CREATE TABLE {name}.t ({columns}) USING parquet PARTITIONED BY (region)"
    )
    spark.sql(f"INSERT INTO {name}.t VALUES (0, DATE '2000-01-01', 7, 'eu')")
    spark.sql(f"CREATE VIEW {name}.v AS SELECT 1D AS a")
    return name


def test_refreshes_schemas_and_partitioning_on_each_run(spark, database, work):
    dead_letters = DeadLetters(spark, work / "letters")
    first_batch = [
        envelope("t", score="1", region="EU"),
        *(
            envelope("t", score=2, region="EU"),
            envelope("t", score=3, region="", new=True),
        ),
        *(
            envelope("t", born="2001-01-01"),
            envelope("v", a=1),
            envelope("_fresh", a=[1]),
        ),
    ]
    for _ in range(2):
        load_into_database(
            create_messages_df(spark, first_batch), database, dead_letters, "first"
        )
    spark.sql(f"ALTER TABLE {database}.t ADD COLUMN theirs STRING")
    write_deliveries(
        work / "inbox", [envelope("t", score=4, theirs=5, region="eu")], first_seq=9
    )
    main(
        [
            "into",
            database,
            "second",
            f"--source={work}/inbox",
            f"--dead-letters={dead_letters.folder}",
        ]
    )

    table_df = spark.table(f"{database}.t").select(
        "score", "not a key", "region", "new", "theirs"
    )
    assert_same_rows(
        table_df,
        [
            (0.0, 7, "eu", None, None),
            (2.0, None, "EU", None, None),
            (3.0, None, None, True, None),
            (4.0, None, "eu", None, "5"),
        ],
    )
    assert spark.sql(f"SHOW PARTITIONS {database}.t").count() == 3
    assert rows_of(spark.table(f"{database}._fresh").select("a")) == [([1.0],)]
    expected_reasons = [
        (1, "unknown_column"),
        (4, "type_mismatch"),
        (5, "unknown_column"),
    ]
    assert_same_rows(
        dead_letters.read().select("seq", "letter.error.reason"), expected_reasons
    )


def test_missing_database_error_includes_name(spark, work):
    with pytest.raises(ValueError, match="no database absent"):
        LiveDatabase(spark, "absent", work)
