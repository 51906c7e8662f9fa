"""Find rows, JSON records and free text that contain any of a list of IDs, using only equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from driftdock.functions.json_values import as_map, as_string
from driftdock.functions.sql_text import literal
from driftdock.operators.parsing import parse_json
from driftdock.runtime.scratch import checkpoint_with_metrics
from driftdock.runtime.skew import skew_join_lookup

_ALPHANUMERIC = "[A-Za-z0-9]"


class IdList:
    """String IDs from a single-column DataFrame of any size, excluding nulls and empty strings."""

    def __init__(self, ids: DataFrame):
        self._ids, metrics = checkpoint_with_metrics(
            ids.toDF("id").selectExpr("STRING(id) AS id").filter("id != ''").distinct(),
            size="coalesce(sum(octet_length(id) + 32), 0)",
        )
        self._bytes = metrics["size"]

    def only(self, df: DataFrame, value: Column) -> DataFrame:
        """Return the rows whose ``value`` exactly matches an ID in the list."""
        return self._join(df, value, "left_semi")

    def without(self, df: DataFrame, value: Column) -> DataFrame:
        """Return the rows whose ``value`` is null or not in the list."""
        return self._join(df, value, "left_anti")

    def in_records(self, texts: DataFrame, field: str) -> DataFrame:
        """Return the ``key`` of each JSON object in ``text`` whose ``field`` is a listed string ID.

        The field name is matched case-insensitively. Nested objects are not searched.
        """
        is_field = f"lower(name) = {literal(field.lower())}"
        values = (
            f"map_values(map_filter({as_map('record')}, (name, value) -> {is_field}))"
        )
        values_df = parse_json(texts, "text", "record").selectExpr(
            "key", f"explode({values}) AS value"
        )
        strings_df = values_df.selectExpr("key", f"{as_string('value')} AS value")
        return self.only(strings_df, col("value")).select("key")

    def in_texts(self, texts: DataFrame) -> DataFrame:
        """Return the ``key`` of each ``text`` that mentions a listed ID. Keys must be unique.

        A match cannot be adjacent to an ASCII letter or digit, so a matching text contains all of
        the ID's tokens. Each text is therefore searched only for IDs whose rarest token it contains.
        """
        tokens = texts.select("key", _split_tokens("text"))
        candidates = skew_join_lookup(
            tokens, self._by_rarest_token(), "token", 2 * self._bytes
        )
        escaped_id = regexp_replace("id", r"\p{Punct}", r"\\$0")
        pattern = concat(
            lit(f"(?<!{_ALPHANUMERIC})"), escaped_id, lit(f"(?!{_ALPHANUMERIC})")
        )
        patterns_df = candidates.select(
            col("key").alias("suspect"), pattern.alias("pattern")
        )
        join_condition = expr("key = suspect AND regexp_like(text, pattern)")
        return texts.join(patterns_df, join_condition, "left_semi").select("key")

    def _by_rarest_token(self) -> DataFrame:
        tokens = self._ids.select("id", _split_tokens("id"))
        counts, metrics = checkpoint_with_metrics(
            tokens.groupBy("token").count(),
            size="coalesce(sum(octet_length(token) + 40), 0)",
        )
        rarest = expr("min_by(token, struct(count, -length(token), token)) AS token")
        return (
            skew_join_lookup(tokens, counts, "token", metrics["size"])
            .groupBy("id")
            .agg(rarest)
        )

    def _join(self, df: DataFrame, value: Column, how: str) -> DataFrame:
        # Wrap the input columns in a struct so they cannot collide with the join columns.
        wrapped = df.select(value.alias("id"), struct("*").alias("row"))
        return skew_join_lookup(wrapped, self._ids, "id", self._bytes, how).select(
            "row.*"
        )


def _split_tokens(text_col: str) -> Column:
    """Explode into distinct tokens: maximal ASCII alphanumeric runs, or single other characters."""
    tokens = regexp_extract_all(text_col, lit(f"(?s){_ALPHANUMERIC}+|."), 0)
    return explode(array_distinct(tokens)).alias("token")
