"""Strict JSON parsing, evaluated once per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftdock.functions.json_text import (
    MAX_NESTING_DEPTH,
    abridge_json,
    parse_values,
    replace_lone_surrogates,
)
from driftdock.functions.sql_text import let


def with_computed(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Add or replace a column, evaluating its expensive expression only once per row.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    here would parse every message repeatedly. It does not push a filter below the generator that
    produces its column, so the value is emitted by a single-element ``explode``.
    Filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, expr(f"explode(array({expression}))"))


def parse_json(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Parse the JSON in column ``text`` into a variant column, to be read with ``get_json_path``.

    The result is null unless the text is exactly one strict JSON value with no duplicate object
    keys. An escaped lone surrogate has no UTF-8 encoding and is read as U+FFFD.

    Long input that fails to parse may only have exceeded the parser's limits, so it is retried in
    abridged form. The ``abridged`` column holds that form and is null for all other rows.
    """
    sanitised = replace_lone_surrogates(text)
    checksum = f"xxhash64({text})"

    def parse_with_checksum(content: str) -> str:
        # Spark's parser ignores anything after the first value. Parse [text, hash of text] instead:
        # if the hash is the second element, the text was a single value with no trailing content.
        return parse_values(f"{content} || ',' || CAST({checksum} AS STRING)")

    abridged = let("refused", sanitised, abridge_json("refused"))
    retry_expr = f"""IF(
        parts IS NULL AND octet_length({text}) > {MAX_NESTING_DEPTH},
        {let("shorter", abridged, f"struct({parse_with_checksum('shorter')} AS parts, shorter AS abridged)")},
        struct(parts AS parts, NULL AS abridged)
    )"""
    is_single_value = f"try_cast(get(attempt.parts, 1) AS BIGINT) = {checksum}"
    parsed = with_computed(
        rows, "attempt", let("parts", parse_with_checksum(sanitised), retry_expr)
    )
    validated = with_computed(
        parsed, name, f"IF({is_single_value}, attempt.parts[0], NULL)"
    )
    return validated.withColumn("abridged", col("attempt.abridged")).drop("attempt")


def get_json_path(document: str, path: str = "", type_name: str = "variant") -> str:
    """Return a SQL expression for the value at a case-sensitive path such as ``.error.reason``.

    It evaluates to null if the path is missing or the value cannot be cast to ``type_name``.
    """
    return f"try_variant_get({document}, '${path}', '{type_name}')"
