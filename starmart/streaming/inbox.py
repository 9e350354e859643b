"""A streaming file source for a feed's landing folder."""

import math
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import month_of
from starmart.sources import filesystem
from starmart.sources.files import CSV_READ_OPTIONS, write_csv, write_parquet
from starmart.sources.tables import INPUT_SCHEMAS

FileFormat = Literal["parquet", "csv"]

# By default Spark silently skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"


class Inbox:
    """A feed's landing folder. Files have all its columns, including ``seq`` and ``landed_on``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: str,
        file_format: FileFormat = "parquet",
    ):
        self.spark = spark
        self.folder = folder
        self.schema = INPUT_SCHEMAS[feed]
        self.file_format = file_format

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the folder recursively, reading each file once regardless of its age."""
        options = {"recursiveFileLookup": "true", "maxFileAge": _MAX_FILE_AGE}
        if self.file_format == "csv":
            options |= CSV_READ_OPTIONS
        if files_per_batch:
            options["maxFilesPerTrigger"] = str(files_per_batch)
        return self.spark.readStream.load(
            self.folder, self.file_format, self.schema, **options
        )

    def replay(self, feed: DataFrame, num_batches: int) -> DataFrame:
        """Write a stored feed to an empty inbox, partitioned by landing month, and stream it.

        Use this to backfill a new streaming job in roughly ``num_batches`` micro-batches.
        """
        if filesystem.glob_paths(self.spark, self.folder, "*"):
            raise FileExistsError(f"The inbox {self.folder} already holds files.")
        write = write_csv if self.file_format == "csv" else write_parquet
        write(
            feed.withColumn("drop", month_of("landed_on")),
            self.folder,
            partition_by=["drop"],
        )
        num_files = filesystem.count(self.spark, self.folder, f"*/*.{self.file_format}")
        return self.watch(math.ceil(num_files / num_batches))
