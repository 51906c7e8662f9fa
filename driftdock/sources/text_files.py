"""Read text files as sequentially numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from driftdock.functions.sql_text import look_up
from driftdock.operators.running import with_running_aggregates
from driftdock.runtime.folders import Folder
from driftdock.runtime.frames import broadcast_if_small, create_local_df
from driftdock.runtime.scratch import checkpoint, checkpoint_with_metrics

# Suffixes that Spark uses to select a compression codec, mapped to the codec's magic bytes in hex.
_MAGIC_PATTERN_BY_SUFFIX = {
    "gz": "^1F8B",
    "gzip": "^1F8B",
    "bz2": "^425A683.(314159|177245)",
    "deflate": "^78(01|5E|9C|DA)",
    "zst": "^28B52FFD",
    "zstd": "^28B52FFD",
    "snappy": "^00",
    "lz4": "^00",
}
_BYTE_ORDER_MARK = "EFBBBF"
_HEADER_BYTES = 8

# Executors can only read whole files, so the driver reads headers of the few larger ones serially.
_LARGEST_FILE_READ_WHOLE = 64 * 2**20

_FILE_METADATA_EXPRS = (
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    "_metadata.file_path AS path",
)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line`` of a folder's files with its ``file_name`` and a zero-based ``seq``.

    ``seq`` is ordered by file name (code point order), then by position in the file. It is
    independent of input splits, so large files can be read in parallel: each split numbers its own
    lines and is offset by the line count of all preceding splits.

    A file is decompressed only if its suffix and magic bytes indicate the same codec. A byte-order
    mark (BOM) is preserved on the first line, as it is on any other line.
    """
    flagged_files_df, metrics = checkpoint_with_metrics(
        _find_misnamed_or_bom_files(spark, folder),
        size="coalesce(sum(2 * octet_length(path) + 64), 0)",
    )
    misnamed = [row.path for row in flagged_files_df.filter("is_misnamed").collect()]
    # The generated IDs are not stable across scans, so checkpoint them together with the lines.
    raw_df = _read_lines(spark, folder, misnamed)
    lines_df = checkpoint(
        raw_df.withColumn("running_id", monotonically_increasing_id())
    )

    split_keys = ["file_name", "path", "split_start"]
    splits_df, metrics = checkpoint_with_metrics(
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.min("running_id").alias("start"))
        .join(broadcast_if_small(flagged_files_df, metrics["size"]), "path", "left"),
        size="coalesce(sum(2 * octet_length(path) + 64), 0)",
    )
    offsets_df = with_running_aggregates(
        splits_df, [], split_keys, sums={"lines_before": "lines"}
    )
    is_bom_stripped = "NOT is_misnamed AND split_start = 0 AND running_id = start"
    return lines_df.join(
        broadcast_if_small(offsets_df, metrics["size"]), split_keys
    ).selectExpr(
        "lines_before + running_id - start AS seq",
        "file_name",
        rf"IF({is_bom_stripped}, '\uFEFF' || line, line) AS line",
    )


def _find_misnamed_or_bom_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find uncompressed files with a codec suffix (``is_misnamed``) and files with a BOM."""
    files_df = spark.read.format("binaryFile").load(folder)
    is_large = col("length") > _LARGEST_FILE_READ_WHOLE
    large_file_headers = [
        {"path": uri, "beginning": Folder(spark, path).read_beginning(_HEADER_BYTES)}
        for path, uri in files_df.filter(is_large)
        .select("path", "_metadata.file_path")
        .collect()
    ]
    magic_pattern = look_up(
        "lower(substring_index(path, '.', -1))", _MAGIC_PATTERN_BY_SUFFIX
    )
    return (
        files_df.filter(~is_large)
        .selectExpr(
            "_metadata.file_path path", f"substr(content, 1, {_HEADER_BYTES}) beginning"
        )
        .union(
            create_local_df(spark, large_file_headers, "path STRING, beginning BINARY")
        )
        .selectExpr(
            "*", f"(hex(beginning) RLIKE {magic_pattern}) IS FALSE AS is_misnamed"
        )
        .filter(f"is_misnamed OR startswith(hex(beginning), '{_BYTE_ORDER_MARK}')")
        .drop("beginning")
    )


def _read_lines(spark: SparkSession, folder: str, misnamed: list[str]) -> DataFrame:
    """Read all lines, loading ``misnamed`` files as binary so Spark does not decompress them."""
    is_misnamed = col("_metadata.file_path").isin(misnamed)
    lines_df = (
        spark.read.text(folder)
        .filter(~is_misnamed)
        .selectExpr(
            *_FILE_METADATA_EXPRS,
            "_metadata.file_block_start AS split_start",
            "value AS line",
        )
    )
    if not misnamed:
        return lines_df
    lines_expr = (
        r"regexp_extract_all(STRING(content), r'(?!\z)([^\r\n]*+)(?:\r\n?|\n)?')"
    )
    binary_df = spark.read.format("binaryFile").load(folder).filter(is_misnamed)
    return lines_df.union(
        binary_df.selectExpr(
            *_FILE_METADATA_EXPRS, "0L AS split_start", f"explode({lines_expr})"
        )
    )
