"""Helpers for building Spark SQL strings from Python values."""

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quoted(name: str) -> str:
    """Quote an identifier so that it is safe to use even if it is a SQL keyword."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {type_name}" for name, type_name in column_types.items()
    )


def is_one_of(text: str, choices: Iterable[str]) -> str:
    """Check whether ``text`` equals one of the given strings."""
    return f"({text} IN ({', '.join(map(literal, choices))}))"


def look_up(key: str, mapping: Mapping[str, str]) -> str:
    """Look up ``key``, returning null if absent. Unlike ``CASE``, this evaluates the key once."""
    pairs = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    return f"map({pairs})[{key}]"


def matches(text: str, pattern: str) -> str:
    """Check whether all of ``text``, including any trailing newline, matches a regex."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating the value only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
