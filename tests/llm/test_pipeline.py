"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from driftdock.llm.vocabularies import vocabulary_path
from driftdock.runtime.scratch import scratch_space, shared_folder, stored
from tests.llm.support import create_documents_df, generate_text
from tests.model.world import group_by
from tests.support import rows_of

PASSAGE = generate_text("passage", 60)
CARD = "4111111111111111"
LONG = generate_text("long", 30_000, "bb")
CLEAN_DOCUMENTS = {
    n: (generate_text(n, 80, lang), lang) for n, lang in enumerate(["aa", "bb"] * 10)
}
ROWS = [
    *((doc_id, *row) for doc_id, row in CLEAN_DOCUMENTS.items()),
    (0, *CLEAN_DOCUMENTS[0]),
    *(
        (30, None, "aa"),
        (31, "", None),
        (32, "12 34 !?", "aa"),
        (33, "漢字だけの文" * 9, None),
    ),
    *((40, LONG, "bb"), (41, f"{LONG} st", "bb")),
    *(
        (50, f"{generate_text(50, 80)} {PASSAGE}", "aa"),
        (51, f"{generate_text(51, 80)} {PASSAGE}", None),
    ),
    (60, f"{generate_text(60, 80)} {CARD}", "aa"),
    (None, generate_text(70, 80), "aa"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    stage_outputs = []

    def store_and_capture(df, folder=None):
        stored_df = stored(df, folder)
        stage_outputs.append(stored_df.collect())
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "stored", store_and_capture)
    create_documents_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    with scratch_space(spark) as scratch:
        segments = corpus_pipeline.run(spark, str(tmp_path)).collect()
        assert len(scratch.names()) == 1
    assert not [
        name for name in shared_folder(spark).names() if name.startswith("corpus")
    ]

    assert {tuple(rows[0].asDict()) for rows in stage_outputs[:4]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    assert [len(rows) for rows in stage_outputs[:4]] == [27, 25, 25, 25]
    identified, deduped, trimmed, pseudonymised = (
        {row.doc_id: row for row in rows} for rows in stage_outputs[:4]
    )
    assert (
        identified.keys() == {*CLEAN_DOCUMENTS, 40, 41, 50, 51, 60, None}
        and identified[51].lang == "aa"
    )
    assert identified.keys() - deduped.keys() == {41}
    assert [doc_id for doc_id in trimmed if trimmed[doc_id] != deduped[doc_id]] == [51]
    assert (trimmed[51].text, trimmed[51].n_chars) == (
        generate_text(51, 80),
        len(generate_text(51, 80)),
    )
    assert [
        doc_id for doc_id in trimmed if trimmed[doc_id] != pseudonymised[doc_id]
    ] == [60]
    assert CARD not in pseudonymised[60].text

    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    segments_by_doc = group_by(
        sorted(segments, key=lambda s: s.start), lambda segment: segment.doc_id
    )
    assert segments_by_doc.keys() == pseudonymised.keys()
    for doc_id, doc_segments in segments_by_doc.items():
        *token_ids, eos_id = np.frombuffer(
            b"".join(segment.ids for segment in doc_segments), "<u4"
        ).tolist()
        assert (tokenizer.decode(token_ids), eos_id) == (pseudonymised[doc_id].text, 0)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 3]),
        ("simhash_near_dedup", [None, 1, 3]),
        ("substring_dedup", [None, 1, 2, 3, 3]),
        ("pii", [None, 1, 2, 3, 3]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_nulls_and_duplicates(spark, name, expected):
    edge_cases_df = create_documents_df(
        spark, [(None, None), (1, None), (2, ""), (3, "same"), (3, "same")]
    )
    input_df = edge_cases_df.withColumns(
        {
            "source": edge_cases_df["lang"],
            "n_chars": edge_cases_df["lang"].cast("bigint"),
        }
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, input_df, "")
    assert [
        doc_id for (doc_id,) in rows_of(result_df.select("doc_id").orderBy("doc_id"))
    ] == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_of(corpus_pipeline.run(spark, str(tmp_path))) == []
