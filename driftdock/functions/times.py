"""Timestamp expressions. All of them use UTC, regardless of the session time zone."""

import re
from dataclasses import dataclass
from datetime import timedelta

from driftdock.functions.json_values import as_exact_bigint
from driftdock.functions.sql_text import literal, matches

# The last millisecond of the year 9999.
LAST_EPOCH_MILLISECOND = 253402300799999

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# Regexes for the valid values of each field in a datetime pattern.
_TIME_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "HH": "[01][0-9]|2[0-3]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "S": "[0-9]",
}
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_GREGORIAN_DATES = (
    {"dd": "0[1-9]|1[0-9]|2[0-8]", "MM": "0[1-9]|1[0-2]"},
    {"dd": "29|30", "MM": "0[13-9]|1[0-2]"},
    {"dd": "31", "MM": "0[13578]|1[02]"},
    {
        "dd": "29",
        "MM": "02",
        "yyyy": f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00",
    },
)


@dataclass(frozen=True)
class TimeRule:
    """Rule for detecting timestamp fields and parsing their values.

    A field is a timestamp if its key contains ``key_part`` (case-sensitive). A pattern consists of
    ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and optionally a run of ``S``, in any order,
    separated by punctuation. Each letter matches exactly one digit.
    """

    key_part: str = "time"
    patterns: tuple[str, ...] = (
        "dd-MM-yyyy HH:mm:ss.SSS",
        "yyyy-MM-dd HH:mm:ss.SSSSSS",
    )

    @property
    def any_time(self) -> str:
        """A regex that matches a valid timestamp in any of the patterns."""
        return "|".join(map(_build_timestamp_regex, self.patterns))

    @property
    def example(self) -> str:
        """A sample timestamp string. Uses all ones, which is valid for every pattern field."""
        return re.sub("[yMdHmsS]", "1", self.patterns[0])

    def applies_to(self, key: str) -> str:
        """Check whether the field with this key must hold a timestamp."""
        return f"contains({key}, {literal(self.key_part)})"

    def is_time(self, value: str) -> str:
        """Check whether a JSON value is a valid timestamp exactly matching one of the patterns."""
        return matches(f"CAST({value} AS STRING)", self.any_time)

    def parse(self, value: str) -> str:
        """Parse a JSON value as a timestamp. Return null if it does not pass ``is_time``."""
        text = f"CAST({value} AS STRING)"
        when_clauses = " ".join(
            f"WHEN {matches(text, _build_timestamp_regex(pattern))} "
            f"THEN to_timestamp_ntz({text}, {literal(pattern)})"
            for pattern in self.patterns
        )
        return f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH}, CASE {when_clauses} END))"

    def is_epoch(self, key: str, value: str) -> str:
        """Check whether a field is a timestamp in epoch milliseconds."""
        in_range = f"{as_exact_bigint(value)} BETWEEN 0 AND {LAST_EPOCH_MILLISECOND}"
        return f"({self.applies_to(key)} AND coalesce({in_range}, false))"

    def spell_out_epoch(self, key: str, value: str) -> str:
        """Format an epoch-millisecond timestamp with the first pattern. Other values are unchanged."""
        elapsed = f"INTERVAL '0.001' SECOND * {as_exact_bigint(value)}"
        text = f"date_format({_EPOCH} + {elapsed}, {literal(self.patterns[0])})"
        return f"IF({self.is_epoch(key, value)}, CAST({text} AS VARIANT), {value})"


DEFAULT_TIME_RULE = TimeRule()


def _build_timestamp_regex(pattern: str) -> str:
    """Build a regex that matches only valid timestamps in a datetime pattern.

    Spark's parser is more lenient, for example about fractional-second digits, and slow to fail.
    """

    def expand_pattern(field_regexes: dict[str, str]) -> str:
        return re.sub(
            "|".join(field_regexes),
            lambda match: f"(?:{field_regexes[match[0]]})",
            re.escape(pattern),
        )

    return "|".join(
        expand_pattern(_TIME_FIELD_PATTERNS | date_regexes)
        for date_regexes in _GREGORIAN_DATES
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: str, period: timedelta) -> str:
    """Return the index, counted from the epoch, of the fixed-length period containing a timestamp."""
    epoch_micros = f"unix_micros({timestamp})"
    period_micros = to_microseconds(period)
    return f"(({epoch_micros} - pmod({epoch_micros}, {period_micros}L)) DIV {period_micros}L)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST({period_number(timestamp, timedelta(days=1))} AS INT))"
