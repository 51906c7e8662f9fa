"""Validation of table and column names, which come from publishers and end up in DDL and paths."""

from driftdock.functions.sql_text import is_one_of, matches

IDENTIFIER_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"

# Metadata columns present in every table.
RESERVED_NAMES = ("_seq", "_batch", "_metadata")


def is_identifier(name: str) -> str:
    """Check whether ``name`` has only ASCII letters, digits and ``_``, with no leading digit."""
    return matches(name, IDENTIFIER_PATTERN)


def are_plain_keys(keys: str) -> str:
    """Check that an array of distinct keys is valid, using a fast path nearly all records pass."""
    all_lower_case = matches(f"array_join({keys}, '')", "[a-z0-9_]*")
    return f"({all_lower_case} AND array_min({keys}) >= 'a')"


def first_invalid_key(keys: str) -> str:
    """Return the first key, in sort order, that is not a valid column name, or null if all are.

    A key is invalid if it is not an identifier, is reserved, or is a case-insensitive duplicate.
    ``keys`` is an array of all the record's keys except ``table_name``.
    """
    is_invalid = (
        f"NOT {is_identifier('key')} OR {is_one_of('lower(key)', RESERVED_NAMES)}"
    )
    sorted_keys = f"""sort_array(
        transform(array_append({keys}, 'table_name'), key -> struct(lower(key) AS name, key AS key))
    )"""
    duplicate_keys = f"""zip_with(
        {sorted_keys}, slice({sorted_keys}, 2, array_size({keys})),
        (this, next) -> IF(this.name = next.name, this.key, NULL)
    )"""
    return f"array_min(filter({keys}, key -> {is_invalid}) || {duplicate_keys})"
