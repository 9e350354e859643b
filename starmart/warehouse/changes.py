"""Company and policy change history, and restatements caused by late-arriving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import to_day, month_of
from starmart.operators.history import attribute_changes, build_versions
from starmart.operators.intervals import diff_histories
from starmart.session import run_concurrently
from starmart.warehouse import gold
from starmart.warehouse.gold import COMPANY_ATTRIBUTES
from starmart.warehouse.silver import POLICIES


def old_and_new_attributes() -> list[Column]:
    """Flatten the ``old`` and ``new`` structs into ``old_name``, ``new_name`` and so on."""
    return [
        F.col(side)[attribute].alias(f"{side}_{attribute}")
        for attribute in COMPANY_ATTRIBUTES
        for side in ("old", "new")
    ]


def company_change_log(companies: DataFrame) -> DataFrame:
    """Return each name, city and industry change with the key of the version it created."""
    versions = gold.build_keyed_company_versions(companies, "previous")
    return attribute_changes(versions, COMPANY_ATTRIBUTES).select(
        "company_key",
        "attribute",
        "company_id",
        F.col("valid_from").alias("changed_on"),
        "old_value",
        "new_value",
    )


def build_policy_versions(policy_feed: DataFrame, known: DataFrame) -> DataFrame:
    """Build each policy's status and premium history, versioned by landing date."""
    valid_records = POLICIES.valid(POLICIES.typed(policy_feed), known)
    tracked_columns = ["status", "premium_amount"]
    return build_versions(
        valid_records, "policy_id", "landed_on", ["seq"], tracked_columns
    )


def count_status_transitions(versions: DataFrame) -> DataFrame:
    """Aggregate monthly status transitions and their premiums from :func:`build_policy_versions`."""
    return (
        versions.filter(F.col("previous.status") != F.col("status"))
        .groupBy(
            month_of("valid_from").alias("month_start"),
            F.col("previous.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("policy_id").alias("policy_count"),
            F.sum("premium_amount").alias("premium_sum"),
        )
    )


def find_restated_reviews(
    reviews: DataFrame, old_companies: DataFrame, new_companies: DataFrame
) -> DataFrame:
    """Return reviews whose as-of company attributes differ between the old and new snapshots.

    The two histories are diffed first, so the reviews are joined once, and only to the intervals
    that changed.
    """
    histories = (
        gold.build_company_states(companies)
        for companies in (old_companies, new_companies)
    )
    diff_index = gold.build_company_index(
        diff_histories(*histories, "company_id", COMPANY_ATTRIBUTES)
    )
    dated_reviews = reviews.withColumn("review_day", to_day("review_date"))
    restated = diff_index.attach_records(
        dated_reviews, "event_id", "review_day", "old", "new"
    )
    return restated.select(
        "event_id", "company_id", "review_day", *old_and_new_attributes()
    )


def build_company_key_map(
    old_companies: DataFrame, new_companies: DataFrame
) -> DataFrame:
    """Map each old version's surrogate key to its new key, or null if the version no longer exists.

    Backdating affects neither a version's identity nor its key, so no fact table has to be read.
    """
    join_keys = ["company_id", "valid_from", *COMPANY_ATTRIBUTES]

    def build_keys(companies: DataFrame, key_alias: str) -> DataFrame:
        versions = gold.build_keyed_company_versions(companies)
        return versions.select(F.col("company_key").alias(key_alias), *join_keys)

    version_keys = run_concurrently(
        new_companies.sparkSession,
        {
            "old": lambda: build_keys(old_companies, "old_key"),
            "new": lambda: build_keys(new_companies, "new_key"),
        },
    )
    key_map = version_keys["old"].join(version_keys["new"], join_keys, "left")
    return key_map.selectExpr(
        "old_key", "new_key", "company_id", "valid_from AS observed_on"
    )
