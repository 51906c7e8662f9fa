"""Type checks and accessors for JSON values stored as ``VARIANT``.

Variant casts are permissive (``true`` becomes 1.0, an object becomes a string), so these accessors
check the JSON type first and return null on a mismatch.
"""

from driftdock.functions.json_text import is_marked_number, scalar_text
from driftdock.functions.sql_text import let, look_up

JSON_KINDS = ("string", "number", "boolean", "null", "array", "object")

# Maps the prefix of a schema_of_variant result to its scalar JSON type.
_KIND_BY_TAG = {
    "STRI": "string",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "BOOL": "boolean",
    "VOID": "null",
}

# A non-zero number with more than six exponent digits would take megabytes as a plain decimal.
_MAX_EXPONENT_DIGITS = 6
OVERSIZED_EXPONENT_PATTERN = (
    f"[-0.]*+[1-9][0-9.]*+[eE][+-]?0*+[0-9]{{{_MAX_EXPONENT_DIGITS + 1},}}"
)


def scalar_tag(value: str) -> str:
    """Return the first four letters of a scalar variant's Spark type, or null for a container.

    Arrays and objects are never passed to ``schema_of_variant``, because deep nesting would cause
    a stack overflow and crash the executor.
    """
    is_scalar = f"{as_array(value)} IS NULL AND {as_map(value)} IS NULL"
    return f"IF({is_scalar}, substr(schema_of_variant({value}), 1, 4), NULL)"


def json_kind(value: str) -> str:
    """Return a variant's JSON type as one of ``JSON_KINDS``."""
    container_kind = f"""CASE
        WHEN {as_array(value)} IS NOT NULL THEN 'array' WHEN {value} IS NOT NULL THEN 'object'
    END"""
    return f"coalesce({look_up(scalar_tag(value), _KIND_BY_TAG)}, {container_kind})"


def as_string(value: str) -> str:
    """Return the value of a JSON string, or null for any other type."""
    return f"IF({scalar_tag(value)} = 'STRI', CAST({value} AS STRING), NULL)"


def as_exact_bigint(value: str) -> str:
    """Cast a JSON number to ``BIGINT`` losslessly: 7, 7.0 and 7e0 work; 7.5 and 1e30 return null."""
    as_double = f"try_cast({value} AS DOUBLE)"
    # Exact numbers are formatted without trailing zeros, so only integers parse back as BIGINT.
    digits = f"""CASE
        WHEN tag IN ('BIGI', 'DECI') THEN CAST({value} AS STRING)
        WHEN tag = 'DOUB' AND {as_double} = rint({as_double})
            THEN CAST(try_cast({as_double} AS DECIMAL(19, 0)) AS STRING)
        WHEN tag = 'STRI' AND {is_marked_number(value)} THEN {to_plain_decimal(scalar_text(value))}
    END"""
    return f"try_cast({let('tag', scalar_tag(value), digits)} AS BIGINT)"


def to_plain_decimal(number_text: str) -> str:
    """Format a JSON number without an exponent or redundant zeros: ``1.50e-3`` becomes ``0.0015``.

    Return null if the number matches ``OVERSIZED_EXPONENT_PATTERN``.
    """
    mantissa = "ltrim('-', substring_index(lower(spelt), 'e', 1))"
    exponent = "regexp_extract(spelt || 'e0', '[eE]([+-]?[0-9]+)')"
    significant_digits = f"ltrim('0', replace({mantissa}, '.'))"
    parts = f"""struct(
        IF(startswith(spelt, '-'), '-', '') AS sign,
        rtrim('0', {significant_digits}) AS digits,
        length({significant_digits}) - length(regexp_extract(spelt, '[.]([0-9]+)'))
            + INT(try_cast(try_cast({exponent} AS INT) AS DECIMAL({_MAX_EXPONENT_DIGITS}))) AS point
    )"""
    formatted = """CASE
        WHEN n.digits = '' THEN '0'
        WHEN n.point <= 0 THEN n.sign || '0.' || repeat('0', -n.point) || n.digits
        WHEN n.point >= length(n.digits) THEN n.sign || rpad(n.digits, n.point, '0')
        ELSE n.sign || overlay(n.digits PLACING '.' FROM n.point + 1 FOR 0)
    END"""
    return let("spelt", number_text, let("n", parts, formatted))


def to_shortest_decimal(value: str) -> str:
    """Format a double as the shortest plain decimal that round-trips. Return null if not finite.

    Java formats some doubles with more digits than needed, such as 1e23 as 9.999999999999999E22.
    """
    scientific_text = """aggregate(sequence(0, 16), STRING(NULL), (found, decimals) -> coalesce(
        found, get(filter(
            array(format_string('%.' || decimals || 'e', number)), text -> DOUBLE(text) = number
        ), 0)
    ))"""
    shortest_text = f"IF(STRING(number) RLIKE '^[-.0-9]{{1,15}}$', STRING(number), {scientific_text})"
    return let(
        "number",
        value,
        f"IF(abs(number) < DOUBLE('inf'), {to_plain_decimal(shortest_text)}, NULL)",
    )


def as_array(value: str) -> str:
    """Return the elements of a JSON array as ``ARRAY<VARIANT>``."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"


def as_map(value: str) -> str:
    """Return the members of a JSON object as ``MAP<STRING, VARIANT>``."""
    return f"try_cast({value} AS MAP<STRING, VARIANT>)"
