"""Line-by-line ingestion of a backlog of source files."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import intake
from starmart.sources.scratch import create_scratch_folder
from starmart.sources.tables import read_input


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the review files into a record, flagging malformed lines."""
    return intake.review_records(read_input(spark, data_dir, "review_lines"))


def read_policy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the policy files using its file's header, flagging malformed lines."""
    return intake.policy_records(read_input(spark, data_dir, "policy_lines"))


def accept_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files that have no malformed lines and return one validation result per file."""
    lines = (
        read_input(spark, data_dir, name) for name in ("review_lines", "policy_lines")
    )
    return intake.ingest_backlog(*lines, create_scratch_folder(spark, "warehouse"))
