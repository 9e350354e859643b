"""Query and repair the manually maintained legacy warehouse, whose keys and history are unreliable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_day
from starmart.operators.history import close_ranges
from starmart.operators.intervals import resolve_overlaps
from starmart.operators.numbering import number_rows
from starmart.operators.relational import latest_per_key
from starmart.warehouse.changes import old_and_new_attributes
from starmart.warehouse.gold import COMPANY_ATTRIBUTES, StarLayout, build_company_index
from starmart.warehouse.silver import current_companies, is_valid_company_id

ARCHIVE = StarLayout(
    date="archive_date",
    company="archive_company",
    channel="archive_channel",
    status="archive_status",
    review="archive_review",
    premium="archive_premium",
)

# When archived versions of a company overlap, the last in this sort order takes precedence.
_PRECEDENCE = ("valid_from", "company_key")


def join_reviews_to_archived_versions(
    reviews: DataFrame, archive_company: DataFrame
) -> DataFrame:
    """As-of join clean reviews to archived company versions, dropping reviews in history gaps."""
    history = resolve_overlaps(
        archive_company.filter(is_valid_company_id()), "company_id", _PRECEDENCE
    )
    dated_reviews = reviews.withColumn("review_day", to_day("review_date"))
    matched = build_company_index(history).attach_records(
        dated_reviews, "event_id", "review_day", "winner"
    )
    return matched.select(
        "event_id",
        "company_id",
        "review_day",
        "rating",
        "winner.company_key",
        "winner.valid_from",
    )


def repair_history(archive_company: DataFrame) -> DataFrame:
    """Rebuild the SCD Type 2 history with no overlaps or gaps and one current version per company.

    Overlaps are resolved by ``_PRECEDENCE``; a temporarily overridden version resumes afterwards.
    Gaps are filled by extending the preceding version, and the last version is open-ended.

    Archived keys are not unique, so versions get new surrogate keys 1..N and retain the old key as
    ``archive_key``. Facts must be rekeyed by company and date, as :mod:`starmart.plans.migration`
    does.
    """
    tracked_columns = ["company_key", *COMPANY_ATTRIBUTES]
    intervals = resolve_overlaps(
        archive_company, "company_id", [*_PRECEDENCE, *COMPANY_ATTRIBUTES]
    )
    change_log = intervals.select(
        "company_id",
        "valid_from",
        *(F.col("winner")[c].alias(c) for c in tracked_columns)
    )
    versions = close_ranges(change_log, "company_id", tracked_columns)
    unkeyed_versions = versions.withColumnRenamed("company_key", "archive_key")
    return number_rows(unkeyed_versions, ["company_id", "valid_from"], "company_key")


def compare_current(archive_company: DataFrame, companies: DataFrame) -> DataFrame:
    """Compare each company's latest archived and current attributes; ``verdict`` is the result."""
    attributes = F.struct(*COMPANY_ATTRIBUTES)
    archived = latest_per_key(
        archive_company.filter(F.col("company_id").isNotNull()),
        ["company_id"],
        [*_PRECEDENCE, *COMPANY_ATTRIBUTES],
    ).select("company_id", attributes.alias("old"))
    current = current_companies(companies).select("company_id", attributes.alias("new"))
    match_status = (
        F.when(F.col("new").isNull(), "only_old")
        .when(F.col("old").isNull(), "only_new")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("different")
    )
    return archived.join(current, "company_id", "full").select(
        "company_id", match_status.alias("verdict"), *old_and_new_attributes()
    )
