"""Optional repairs for records that schema inference would otherwise reject."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftdock.functions.event_fields import EXACT_MEMBERS
from driftdock.functions.json_text import to_json_text, restore_long_keys
from driftdock.functions.json_values import as_array, json_kind, as_map
from driftdock.functions.names import first_invalid_key
from driftdock.functions.sql_text import let
from driftdock.functions.times import DEFAULT_TIME_RULE, TimeRule
from driftdock.operators.parsing import get_json_path, parse_json, with_computed


def needs_repair(time_rule: TimeRule = DEFAULT_TIME_RULE) -> str:
    """Return a SQL predicate for parsed envelopes whose record ``repair_records`` would change."""
    entry_needs_repair = f"""{_is_object("entry.value")} OR {_is_empty("entry.value")}
        OR {time_rule.is_epoch("entry.key", "entry.value")}"""
    # Rounding to the nearest double can make a number look like an epoch timestamp when it is not.
    approximate_check, exact_check = (
        f"exists(map_entries({members}), entry -> {entry_needs_repair})"
        for members in ("members", EXACT_MEMBERS)
    )
    return f"(error IS NULL AND {approximate_check} AND {exact_check})"


def repair_records(
    records: DataFrame, time_rule: TimeRule = DEFAULT_TIME_RULE
) -> DataFrame:
    """Repair the well-formed records returned by ``parse_envelope``.

    Nested objects are flattened into ``parent_child`` fields at any depth, except inside arrays.
    Nulls and empty arrays are then dropped, and epoch timestamps are formatted as strings. A record
    whose new names collide or are invalid is left unchanged and flagged as ``bad_column_name``.
    """
    flattened = let("exact", EXACT_MEMBERS, _flatten_members("exact"))
    repaired = f"""IF(
        {needs_repair(time_rule)},
        transform(
            filter({flattened}, entry -> NOT {_is_empty("entry.value")}),
            entry -> struct(
                entry.key AS key, {time_rule.spell_out_epoch("entry.key", "entry.value")} AS value
            )
        ),
        NULL
    )"""
    invalid_key = first_invalid_key("repaired.key")
    checked = with_computed(
        with_computed(records, "repaired", repaired), "unusable", invalid_key
    )
    repaired_json = to_json_text(
        "struct(table_name, map_from_entries(repaired) AS data)"
    )
    is_repaired = "repaired IS NOT NULL AND unusable IS NULL"
    members = let(
        "own",
        get_json_path("document", ".data", "map<string,variant>"),
        restore_long_keys("own"),
    )
    return (
        with_computed(checked, "mended", f"IF({is_repaired}, {repaired_json}, NULL)")
        .withColumnRenamed("abridged", "abridged_before")
        .transform(parse_json, "mended", "document")
        .withColumns(
            {
                "members": expr(f"IF(mended IS NULL, members, {members})"),
                "message": expr("coalesce(mended, message)"),
                "abridged": expr("IF(mended IS NULL, abridged_before, abridged)"),
                "has_plain_keys": expr("has_plain_keys AND repaired IS NULL"),
                "error": expr("IF(unusable IS NULL, error, 'bad_column_name')"),
                "location": expr("coalesce(unusable, location)"),
            }
        )
        .drop("repaired", "unusable", "mended", "document", "abridged_before")
    )


def _is_object(value: str) -> str:
    return f"({json_kind(value)} = 'object')"


def _is_empty(value: str) -> str:
    return f"(is_variant_null({value}) OR array_size({as_array(value)}) <=> 0)"


def _flatten_members(members: str) -> str:
    """Return a SQL expression for a variant map's entries with all nested objects flattened.

    Each iteration flattens one level. The number of opening braces is an upper bound on the
    nesting depth, and iterations beyond the last level are no-ops.
    """
    brace_count = f"regexp_count(to_json({members}), '[{{]')"
    flattened = f"""flatten(transform(progress.entries, parent -> coalesce(
        transform(
            map_entries({let("nested", as_map("parent.value"), restore_long_keys("nested"))}),
            child -> struct(parent.key || '_' || child.key AS key, child.value AS value)
        ),
        array(parent)
    )))"""
    had_objects = f"exists(progress.entries, parent -> {_is_object('parent.value')})"
    return f"""aggregate(
        sequence(1, {brace_count}),
        struct(map_entries({members}) AS entries, true AS is_nested),
        (progress, step) -> IF(
            progress.is_nested, struct({flattened} AS entries, {had_objects} AS is_nested), progress
        ),
        progress -> progress.entries
    )"""
