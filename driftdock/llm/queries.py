"""Queries that run the corpus operators with production settings on full tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from driftdock.llm.byte_bpe import BytePairCodec
from driftdock.llm.corpus import assign_fold, get_pseudonym_key, read_documents
from driftdock.llm.language_id import LanguageIdentifier
from driftdock.llm.language_model import LanguageModel
from driftdock.llm.packing import SequencePacker, pack_sequences
from driftdock.llm.pseudonyms import pseudonymise
from driftdock.llm.simhash import near_duplicate_groups
from driftdock.llm.substring_dedup import remove_repeated_passages
from driftdock.llm.vector_search import quantise, top_inner_products
from driftdock.llm.vocabularies import vocabulary_path

# Brute-force DuckDB reference query for ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        CAST(list_dot_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# Brute-force DuckDB reference query for ``repeated_passages``.
REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    )
), repeats AS (
    SELECT *, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat
    FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER behind AS is_removed
    FROM repeats
    WINDOW behind AS (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantised inner product."""
    embeddings = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_documents(spark, sf_dir), min_words=13)
    # The pattern skips single spaces, which avoids nearly all replacements.
    single_spaced = regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    kept_text = coalesce(trim(single_spaced), lit(""))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(kept_text, 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    documents = read_documents(spark, sf_dir)
    held_out = assign_fold("doc_id", 10) == 0
    model = LanguageModel.train(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two thirds of the corpus."""
    documents = read_documents(spark, sf_dir)
    held_out = assign_fold("doc_id", 3) == 1
    predictions = LanguageIdentifier.train(documents.filter(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_pair_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    codec = BytePairCodec(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    return codec.encode_and_decode(read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 1,024-token sequences and return each chunk's position."""
    documents = read_documents(spark, sf_dir)
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    return pack_sequences(
        documents, tokenizer_path, SequencePacker(capacity=1024), end_id=0
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_cost",
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymise PII in each document and return the text with the replacement positions."""
    return pseudonymise(
        read_documents(spark, sf_dir), get_pseudonym_key(spark)
    ).selectExpr(
        "doc_id",
        "text",
        "size(replaced) AS n_replaced",
        "to_json(replaced) AS replaced",
    )
