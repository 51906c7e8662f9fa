"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return ``DOCUMENT_COLUMNS`` and drop every other input column, regardless of its name.
Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from driftdock.llm.corpus import repartition_small_scan, get_pseudonym_key
from driftdock.llm.language_id import LanguageIdentifier, has_letter
from driftdock.llm.packing import SequencePacker, pack_sequences
from driftdock.llm.pseudonyms import pseudonymise
from driftdock.llm.simhash import drop_near_duplicates
from driftdock.llm.substring_dedup import remove_repeated_passages
from driftdock.llm.vocabularies import vocabulary_path
from driftdock.runtime.scratch import scratch_space, shared_folder, stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Minimum fraction by which a language must compress a text to match. Typical prose is near 0.7.
MIN_LANGUAGE_FIT = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the labelled languages.

    Texts that are null, empty or have no letters are also dropped. A mix of labelled languages is
    kept, even on a tie. A missing ``lang`` is filled with the prediction. Duplicate rows are all
    kept or all dropped. With no labelled documents to train on, every text with a letter is kept.
    """
    documents = _prepare_documents(docs)
    identifier = LanguageIdentifier.train(documents)
    if not identifier.languages:
        return documents.filter(has_letter(col("text")))
    return (
        identifier.identify(documents)
        .filter(col("fit") >= MIN_LANGUAGE_FIT)
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (SimHashes within two bits), keeping the smallest id in each group.

    Texts without words form one group. Duplicate rows are reduced to one, but rows with a null id
    are always kept.
    """
    return drop_near_duplicates(
        _prepare_documents(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id.

    No rows are dropped, even if no words remain. Rows with a null text or id are unchanged, and
    duplicate rows get the same result.
    """
    deduplicated_df = remove_repeated_passages(_prepare_documents(docs), min_words=13)
    return _update_char_counts(deduplicated_df, was_changed=col("n_removed") > 0)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with pseudonyms derived from the session's key.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    pseudonymised_df = pseudonymise(_prepare_documents(docs), get_pseudonym_key(spark))
    return _update_char_counts(pseudonymised_df, was_changed=size("replaced") > 0)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into 1,024-token sequences, returning the segments with their ids.

    Every row is packed, including duplicates. A null or empty text yields only the end token.
    """
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    return pack_sequences(
        _prepare_documents(docs),
        tokenizer_path,
        SequencePacker(capacity=1024),
        end_id=0,
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage's output is written as Parquet to the shared folder and read back by the next stage.
    Intermediate results are deleted before returning.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = PIPELINE_STAGES
    with shared_folder(spark).temporary_child("corpus") as temp_dir:
        for name, stage in cleaning_stages:
            with scratch_space(spark):
                docs = stored(stage(spark, docs, sf_dir), temp_dir / name)
        return stored(packing_stage(spark, docs, sf_dir))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_small_scan(docs, "doc_id").select(*DOCUMENT_COLUMNS)


def _update_char_counts(documents: DataFrame, was_changed: Column) -> DataFrame:
    n_chars = when(was_changed, length("text")).otherwise(col("n_chars"))
    return documents.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
