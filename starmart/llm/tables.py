"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.draws import Draws
from starmart.operators.relational import latest_per_key
from starmart.session import session_settings
from starmart.sources.files import read_parquet, write_parquet
from starmart.sources.scratch import create_scratch_folder, scratch_scope

# Each step of these operators materializes its output, so its shuffle files are never read again.
EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_CLASSES = 1000
"""Maximum number of distinct labels for a classifier; more suggests the wrong label column."""

_MAX_BROADCAST_ROWS = 1_000_000


def self_cleaning(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and clean up its intermediate data.

    The job's first argument must be a DataFrame. Shuffle files are deleted after each step and
    scratch tables at the end, so peak disk usage is that of the largest step rather than the sum
    of all steps.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_dir = create_scratch_folder(spark, "table")
        with scratch_scope(), session_settings(spark, EAGER_SHUFFLE_CLEANUP):
            result = job(df, *args, **kwargs)
            write_parquet(result, output_dir)
        return read_parquet(spark, output_dir, result.schema)

    return wrapper


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except ``names`` (case-insensitive), escaping special characters."""
    excluded = {name.lower() for name in names}
    remaining = (name for name in df.columns if name.lower() not in excluded)
    return [F.col("`" + name.replace("`", "``") + "`") for name in remaining]


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop null ids and deduplicate by ``id_col``, keeping the row with the max ``content_col``.

    Only the ids are shuffled unless duplicates exist.
    """
    non_null = df.filter(F.col(id_col).isNotNull())
    if (
        non_null.groupBy(id_col)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .count()
        == 0
    ):
        return non_null
    row_structs = non_null.select(F.struct(*columns_except(non_null)).alias("row"))
    order_by = [F.col("row")[content_col], F.xxhash64(F.col("row").cast("string"))]
    return latest_per_key(row_structs, [F.col("row")[id_col]], order_by).select("row.*")


def broadcast_if_small(df: DataFrame, listed: str | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most a million rows. Assumes a few short columns.

    Without the hint, Spark learns the size of a filtered table only after it has begun to shuffle
    the texts on the other side. Larger tables fall back to a shuffle join. Each element of the
    array column ``listed`` counts as a row.
    """
    rows = df.select(F.explode_outer(listed)) if listed else df
    return F.broadcast(df) if rows.count() <= _MAX_BROADCAST_ROWS else df


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is not in ``excluded``."""
    return join_labels(docs, excluded.select("doc_id"), "left_anti").select(
        columns_except(docs)
    )


def join_labels(docs: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Join a narrow table on ``doc_id``; see :func:`broadcast_if_small`."""
    return docs.join(broadcast_if_small(labels), "doc_id", how)


def sample_per_label(
    labelled: DataFrame, limit: int
) -> tuple[DataFrame, dict[object, int]]:
    """Return a stratified sample of about ``limit`` rows per non-null ``label``, and label counts.

    Labels with fewer rows are kept in full. Rows are sampled by a hash of ``doc_id``, so the sample
    is deterministic and needs no shuffle. Counts are taken before sampling, in descending order.
    """
    labelled = labelled.filter(F.col("label").isNotNull())
    counts_df = labelled.groupBy("label").count().orderBy(F.desc("count"), "label")
    counts = dict(counts_df.take(MAX_CLASSES + 1))
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"More than {MAX_CLASSES} distinct labels.")
    fractions = [
        F.when(F.col("label") == label, limit / n)
        for label, n in counts.items()
        if n > limit
    ]
    is_sampled = Draws(0, "doc_id", "training sample").uniform() < F.coalesce(
        *fractions, F.lit(1.0)
    )
    return labelled.filter(is_sampled), counts
