"""Parquet, JSON lines and CSV readers and writers, configured for lossless round trips."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import with_settings

Schema = StructType | str

# Standard CSV: quotes are doubled, and whitespace, line breaks and NUL in values are preserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Multiline CSV is not splittable (one task reads a whole file), so limit the file size.
_CSV_ROWS_PER_FILE = 1_000_000

# A gzip file is not splittable either, and decompresses to about ten times its size.
_COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 200_000}

UNSORTED_PARTITION_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "48"}
"""Session settings that let a task keep one file open per partition instead of sorting by it."""

# A Unicode noncharacter. Using it as nullValue stops Spark from reading "" as null.
_SENTINEL_CHAR = "\ufdd0"


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read Parquet. An explicit schema avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the table at ``path``, including all existing partitions, with zstd Parquet."""
    writer = df.write.options(compression="zstd", partitionOverwriteMode="static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)


def read_jsonl(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read JSON lines; a malformed line fails the job that reads it."""
    return spark.read.schema(schema).json(
        path, mode="FAILFAST", allowSingleQuotes=False
    )


def write_jsonl(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with JSON lines that include null fields, gzipped if ``compressed``."""
    writer = df.write.options(**(_COMPRESSED_WRITE_OPTIONS if compressed else {}))
    writer.json(path, mode="overwrite", ignoreNullFields=False)


def read_csv(
    spark: SparkSession, path: str, schema: Schema | None, keep_empty_text: bool = False
) -> DataFrame:
    """Read CSV; a malformed line or a header that doesn't match the schema fails the job.

    Without a schema, columns are strings named from the header, which all files must share.
    Empty fields are null. With ``keep_empty_text``, quoted empty fields are empty strings.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    return reader.csv(
        path, schema, nullValue=_SENTINEL_CHAR if keep_empty_text else None
    )


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), compressed: bool = False
) -> None:
    """Overwrite ``path`` with CSV files that each have a header, preserving sort order."""
    writer = df.write.options(
        **_CSV_DIALECT,
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    ).options(**(_COMPRESSED_WRITE_OPTIONS if compressed else {}))
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")


def write_counted(
    write: Callable[[DataFrame, str], None], df: DataFrame, path: str
) -> int:
    """Write ``df`` with one of this module's writers and return the observed row count.

    The write runs in a copy of the session, because a session that has used an ``Observation`` is
    no longer serialisable, which fitted MLlib models require.
    """
    # Without the no-op filter, moving a cached DataFrame to the new session would uncache it.
    isolated_df = with_settings(df.filter("true"), {})
    observation = Observation()
    write(isolated_df.observe(observation, F.count("*").alias("rows")), path)
    row_count = observation.get["rows"]
    # The observation's listener would keep the copied session alive until the application ends.
    isolated_df.sparkSession._jsparkSession.listenerManager().clear()
    return row_count


def file_position() -> Column:
    """Return a sort key that orders scanned rows by file name, then by position in the file.

    Select it directly on the scan. Its fields are the file path, the split's start offset and a
    row id that is consecutive within a split.
    """
    return F.struct(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("row"),
    )
