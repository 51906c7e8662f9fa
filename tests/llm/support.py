"""Helpers for building small test corpora with edge cases. All texts here are synthetic."""

import random
import re

import pyarrow.parquet

from driftdock.runtime.frames import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ri to mu na shi ko ya".split(),
    "bb": "sch ein ung ver lich ber ü st".split(),
    "cc": "пра во ли ска но ть ме до".split(),
}

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = (
    "score fingerprint component_id n_words removed spans words start ids decoded replaced "
    "lang_pred fit row rank id vector tile length offset count copies a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "a b\x1fc\x00d",
    "😀 ÄÖ 12 !?",
]


def generate_text(seed, num_words, language="aa"):
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows, with ``CLASHING_NAMES`` columns."""
    records = [
        dict(
            zip(("doc_id", "text", "lang"), row),
            source="s",
            n_chars=row[1] and len(row[1]) or 0,
        )
        for row in rows
    ]
    return with_clashing_columns(
        create_local_df(spark, records, DOCUMENT_SCHEMA).coalesce(partitions)
    )


def sample_documents(folder):
    """Read the documents in ``folder`` as ``(doc_id, text, lang)`` tuples."""
    table = pyarrow.parquet.read_table(f"{folder}/documents.parquet")
    return list(zip(*table.select(["doc_id", "text", "lang"]).to_pydict().values()))
