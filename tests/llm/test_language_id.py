"""Tests for cross-parsing phrase counts and language identification."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as some

from driftdock.llm import queries
from driftdock.llm.language_id import LanguageIdentifier, PhraseCounter
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    sample_documents,
)
from tests.support import rows_of

LABELLED = [
    (n, generate_text(n, 60, language), language)
    for n in range(20)
    for language in SYLLABLES
]


def identify_languages(spark, identifier, texts):
    df = create_documents_df(
        spark, [(None, text, "misleading") for text in texts], partitions=1
    )
    return rows_of(identifier.identify(df).select("lang_pred", "score"))


@settings(database=None, deadline=None)
@given(some.text("abc", min_size=1, max_size=40), some.text("abcd", max_size=40))
def test_phrase_count_uses_greedy_longest_match(reference, text):
    num_phrases, rest = 0, text
    while rest:
        match_length = max(
            length for length in range(len(rest) + 1) if rest[:length] in reference
        )
        num_phrases, rest = num_phrases + 1, rest[max(match_length, 1) :]
    padded_bytes = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    assert PhraseCounter.of(reference.encode()).count(padded_bytes) == [num_phrases]


def test_identifier_handles_edge_cases(spark):
    invalid_rows = [
        (1, None, "xx"),
        (2, "123 !?", "yy"),
        (None, generate_text(1, 60), None),
    ]
    train_df = create_documents_df(
        spark, [*LABELLED, *LABELLED[:9], *invalid_rows, (3, "ka", "tiny")]
    )
    identifier = LanguageIdentifier.train(train_df, sample_bytes=4000)
    assert list(identifier.languages) == [*SYLLABLES, "tiny"]
    assert max(counter.size for counter in identifier.languages.values()) == 4000

    long_mixed_text = (
        f"{generate_text(1, 5000, 'aa')} {generate_text(2, 200_000, 'bb')}"
    )
    texts = [
        generate_text(99, 9, "cc").upper(),
        long_mixed_text,
        "漢字だけの文",
        None,
        "",
        "12 ² !?",
        None,
    ]
    uppercase, long, unseen_language, *no_letters = identify_languages(
        spark, identifier, texts
    )
    assert (uppercase[0], long[0]) == ("cc", "bb") and min(uppercase[1], long[1]) > 0.3
    assert unseen_language[1] == 0 and no_letters == [("und", 0)] * 4
    assert identify_languages(spark, identifier, []) == []


def test_mixed_language_text_has_low_score_but_positive_fit(spark):
    identifier = LanguageIdentifier.train(create_documents_df(spark, LABELLED))
    texts = [
        f"{generate_text(1, 130, 'aa')} {generate_text(2, 100, 'bb')}",
        "qxzj pwfq djxp zqqf " * 9,
    ]
    mixed, noise = identifier.identify(
        create_documents_df(spark, enumerate(texts), 1)
    ).collect()
    assert mixed.score < 0.3 and mixed.fit > 0 and noise.score == noise.fit == 0


def test_training_excludes_foreign_language_text(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang)
        for n in range(300)
        for lang in ("aa", "cc")
    ]
    mislabelled = [(n, generate_text(n, 40, "cc"), "aa") for n in range(300, 360)]
    identifier = LanguageIdentifier.train(
        create_documents_df(spark, rows + mislabelled), sample_bytes=8000
    )
    assert identifier.languages["aa"].symbols.max() < 128


def test_tie_returns_first_sorted_label_with_zero_score(spark):
    train_df = create_documents_df(
        spark, [(1, generate_text(1, 60), "b"), (2, generate_text(1, 60), "a")]
    )
    assert identify_languages(
        spark, LanguageIdentifier.train(train_df), [generate_text(2, 30)]
    ) == [("a", 0)]


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.train(create_documents_df(spark, []))
    assert identify_languages(spark, identifier, ["words"]) == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, sample):
    labels = {doc_id: lang for doc_id, _, lang in sample_documents(sample.folder)}
    rows = queries.document_languages(spark, sample.folder).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0.25 * len(rows)
