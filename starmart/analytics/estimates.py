"""Approximate aggregates using mergeable sketches, which shuffle kilobytes and avoid a sort."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.analytics.premiums import enrich_policies
from starmart.functions.dates import month_of
from starmart.operators.intervals import AsOfIndex
from starmart.warehouse.silver import normalize_company_id

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def estimate_active_companies(reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct companies over a cube of channel and month.

    Totals are merged from the finest-grain sketches, so reviews are scanned and hashed only once.
    """
    sketches = reviews.groupBy(
        "channel", month_of("review_date").alias("month_start")
    ).agg(
        F.count("*").alias("reviews"),
        F.hll_sketch_agg("company_id", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return sketches.cube("channel", "month_start").agg(
        F.sum("reviews").alias("review_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("company_estimate"),
    )


def premium_quantiles(policies: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Compute the exact min and max and the approximate p50, p90 and p99 premium per industry."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "premium_amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        enrich_policies(["industry"], policies, timeline)
        .groupBy("industry")
        .agg(
            F.count("*").alias("policy_count"),
            F.min("premium_amount").alias("min_premium"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
            F.max("premium_amount").alias("max_premium"),
        )
    )


def find_frequent_companies(feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the company ids that account for at least ``share`` of a raw feed's rows.

    Ids below half of that share are never returned. Only case and padding are normalised, so
    cardinality is unbounded; a frequent-items sketch finds heavy hitters without counting every id.
    """
    share_threshold = 0.75 * share
    num_candidates = math.ceil(2 / share)
    top_k = F.call_function(
        "approx_top_k",
        normalize_company_id(),
        F.lit(num_candidates),
        F.lit(10 * num_candidates),
    )
    return (
        feed.filter(F.col("company_id").isNotNull())
        .agg(top_k.alias("heavy"), F.count("*").alias("feed_rows"))
        .select(F.inline("heavy").alias("company_id", "row_estimate"), "feed_rows")
        .filter(F.col("row_estimate") >= F.col("feed_rows") * share_threshold)
    )
