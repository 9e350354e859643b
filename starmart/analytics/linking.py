"""Entity resolution for companies registered under more than one id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalise_text
from starmart.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from starmart.warehouse.silver import (
    UNKNOWN_ATTRIBUTE,
    UNKNOWN_NAME,
    get_known_company_ids,
)


def link_duplicate_companies(companies: DataFrame) -> DataFrame:
    """Assign each company id a ``group_id`` (the smallest id in its group) and a ``group_size``.

    Two ids are linked if they ever had the same name and city, after normalising case and
    whitespace. Links are transitive, so a company is tracked across renames and relocations.
    Placeholder values never match.
    """
    match_keys = companies.select(
        "company_id",
        normalise_text("name").alias("name"),
        normalise_text("city").alias("city"),
    ).filter(
        ~F.col("name").isin("", UNKNOWN_NAME.lower())
        & ~F.col("city").isin("", UNKNOWN_ATTRIBUTE.lower())
    )
    edges = build_edges_by_shared_value(match_keys, "company_id", ["name", "city"])
    duplicates = connected_components(edges).toDF("company_id", "group_id")
    return (
        get_known_company_ids(companies)
        .join(duplicates, "company_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "company_id"))
        .join(duplicates.groupBy("group_id").count(), "group_id", "left")
        .select(
            "company_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
        )
    )
