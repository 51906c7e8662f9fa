"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity join
in ``pivot_join``, so any number of exact duplicates contributes a single row. Group labels are
joined back with a broadcast or salted join, so no group has to fit in one task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, row_number

from driftdock.llm.batches import (
    Columns,
    column,
    text_or_empty,
    temp_column_name,
    with_derived_columns,
)
from driftdock.llm.pivot_join import link_near_fingerprints
from driftdock.llm.words import (
    counts_to_offsets,
    hash_texts,
    concat_ranges,
    split_words,
    segment_sums,
)
from driftdock.operators.components import connected_components
from driftdock.runtime.frames import broadcast_if_small
from driftdock.runtime.scratch import checkpoint_with_metrics, stored
from driftdock.runtime.skew import skew_join_summaries

_SEED = 42


def with_simhash(
    documents: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``: the bits set in over half the XXH64 hashes of the text's shingles.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, weighted by frequency. A
    text with fewer words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    simhash_fn = partial(_simhash, shingle_words)
    inputs = [text_or_empty(text_column)]
    return with_derived_columns(
        documents, inputs, simhash_fn, "fingerprint BIGINT", block_bytes=2**19
    )


def _simhash(shingle_words: int, texts: pa.Array) -> Columns:
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_sizes = np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
    word_indices = concat_ranges(
        concat_ranges(words.bounds[:-1], shingle_counts), shingle_sizes
    )
    values = words.values.cast(pa.large_binary()).take(word_indices)
    shingles = pa.LargeListArray.from_arrays(counts_to_offsets(shingle_sizes), values)
    hashes = hash_texts(pc.binary_join(shingles, pa.scalar(b" ", values.type)), _SEED)

    hash_bits = hashes.view(np.int64)
    offsets = counts_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        votes = segment_sums((hash_bits >> bit) & 1, offsets)
        fingerprints |= (2 * votes > shingle_counts).astype(np.int64) << bit
    return [fingerprints]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning ``(doc_id, fingerprint, component_id)`` per input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, so an unlinked document gets
    its own id.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are linked like
    any others. Duplicate rows are preserved, and sharing an id does not link two texts. A row with
    a null id gets its group's label, which is null if all ids in the group are null. Other columns
    are ignored, and empty input returns an empty result.
    """
    texts = documents.select(
        column(id_column).cast("bigint").alias("doc_id"),
        column(text_column).alias("text"),
    )
    hashed = stored(with_simhash(texts, shingle_words).drop("text"))
    distinct_fingerprints, metrics = checkpoint_with_metrics(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        ),
        count="count(*)",
    )
    edges = link_near_fingerprints(
        distinct_fingerprints, metrics["count"], max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    # Most documents are singletons and need no label.
    duplicates, metrics = checkpoint_with_metrics(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "fingerprint")),
        size="32 * count(*)",
        fingerprints="count(*)",
        documents="coalesce(sum(copies), 0)",
    )
    size_bytes = metrics["size"]
    representatives = duplicates.groupBy("component").agg(
        F.min("first_id").alias("leader"), count("*").alias("members")
    )
    labelled = skew_join_summaries(
        duplicates, representatives, "component", metrics["fingerprints"], size_bytes
    )
    labels = labelled.selectExpr("fingerprint", "leader", "copies AS members")
    return skew_join_summaries(
        hashed, labels, "fingerprint", metrics["documents"], size_bytes, "left"
    ).select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the document with the smallest id in each group, preserving all columns.

    Groups come from ``near_duplicate_groups``, so all texts without words are duplicates of each
    other. Rows that share an id count as one document, and the row whose text sorts first is
    kept. Rows with a null id cannot be distinguished and are all kept.
    """
    groups = near_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    temp_name = temp_column_name()
    doc_id = column(id_column).cast("bigint")
    affected_ids, metrics = checkpoint_with_metrics(
        groups.filter("doc_id IS NOT NULL")
        .groupBy(col("doc_id").alias(temp_name))
        .agg(
            expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("copies")
        )
        .filter("NOT stays OR copies > 1"),
        size="24 * count(*)",
        repeated="count_if(stays)",
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(ids.select(temp_name), metrics["size"])
        return documents.join(join_keys, doc_id == col(temp_name), how)

    unaffected = filter_by_ids(affected_ids, "left_anti")
    if not metrics["repeated"]:
        return unaffected
    window = Window.partitionBy(doc_id).orderBy(column(text_column).asc_nulls_last())
    duplicates = filter_by_ids(affected_ids.filter("stays"), "left_semi")
    deduplicated = duplicates.withColumn(temp_name, row_number().over(window)).filter(
        col(temp_name) == 1
    )
    return unaffected.union(deduplicated.drop(temp_name))
