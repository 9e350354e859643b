"""Models for channel-adjusted ratings, policy lapse risk and company segmentation."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.analytics.companies import union_activity
from starmart.analytics.premiums import enrich_policies
from starmart.functions.dates import to_day
from starmart.operators.effects import fit_crossed_effects
from starmart.operators.intervals import AsOfIndex
from starmart.operators.relational import sum_measures
from starmart.operators.skew import join_skewed
from starmart.sources.scratch import materialize
from starmart.warehouse.marts import RATING_MEASURES

LOST_STATUSES = ("lapsed", "cancelled")

# Pseudo-count for smoothing a company's mean rating towards the midpoint of the scale.
_PRIOR_REVIEWS = 5
_MIDDLE_RATING = 3

# Pseudo-count for smoothing an industry's loss rate towards the overall loss rate.
_PRIOR_POLICIES = 50

# Log-odds are clipped to this bound, so no probability rounds to 0 or 1.
_MAX_LOG_ODDS = 12.0

# Floating-point sums differ in their last bits between runs. Rounding coefficients and features
# keeps model results reproducible.
_STABLE_DIGITS = 6

# k-means is seeded per partition, so its input needs a fixed partitioning. There are at most
# ``MAX_COMPANIES`` points, regardless of the size of the fact tables.
_SEGMENT_PARTITIONS = 8


def channel_adjusted_ratings(reviews: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate each company's rating, adjusted for the bias of its review channels.

    ``penalty`` shrinks companies and channels with few reviews towards the overall mean.
    """
    totals = materialize(
        reviews.groupBy("company_id", "channel").agg(
            F.count("*").alias("review_count"), F.sum("rating").alias("rating_sum")
        )
    )
    mean = (
        totals.agg(F.try_divide(F.sum("rating_sum"), F.sum("review_count"))).first()[0]
        or 0.0
    )
    centred = totals.select(
        "company_id",
        "channel",
        F.col("review_count").alias("weight"),
        (F.col("rating_sum") - mean * F.col("review_count")).alias("total"),
    )
    effects = fit_crossed_effects(centred, "company_id", "channel", penalty)
    return (
        sum_measures(totals, ["company_id"], RATING_MEASURES)
        .join(effects, "company_id")
        .select(
            "company_id",
            *RATING_MEASURES,
            (F.col("effect") + mean).alias("adjusted_rating")
        )
    )


def predict_policy_lapse(
    policies: DataFrame, reviews: DataFrame, timeline: AsOfIndex, cutoff: date
) -> DataFrame:
    """Predict the lapse or cancellation ``probability`` of policies starting from ``cutoff`` on.

    Only active, lapsed and cancelled policies are used. A logistic regression on the premium, the
    company's smoothed rating and its industry's excess loss rate is trained on policies starting
    before ``cutoff``. No later policy or review leaks into training; the true label, ``lost``, is
    returned only for evaluation.
    """
    smoothed_rating = F.sum(F.col("rating") - _MIDDLE_RATING) / (
        F.count("*") + _PRIOR_REVIEWS
    )
    company_ratings = (
        reviews.filter(to_day("review_date") < cutoff)
        .groupBy("company_id")
        .agg(smoothed_rating.alias("standing"))
    )
    labelled_policies = policies.filter(F.col("status").isin("active", *LOST_STATUSES))
    # Safe to broadcast: one row per company, so at most ``MAX_COMPANIES`` rows.
    examples = materialize(
        enrich_policies(["industry"], labelled_policies, timeline)
        .join(F.broadcast(company_ratings), "company_id", "left")
        .select(
            "policy_id",
            F.col("status").isin(*LOST_STATUSES).alias("lost"),
            (F.col("start_day") < cutoff).alias("is_training"),
            F.log1p("premium_amount").alias("log_premium"),
            F.zeroifnull("standing").alias("standing"),
            "industry",
        )
    )
    base_rate = (
        examples.filter("is_training").agg(F.avg(F.col("lost").cast("int"))).first()[0]
    )
    if base_rate in (None, 0, 1):
        probability = F.lit(0.5)
    else:
        examples = _add_industry_excess_loss_rate(examples, base_rate)
        feature_cols = ["log_premium", "standing", "industry_record"]
        probability = _fit_logistic_regression(
            examples.filter("is_training"), "lost", feature_cols
        )
    holdout = examples.filter(~F.col("is_training"))
    return holdout.select("policy_id", "lost", probability.alias("probability"))


def segment_companies(
    reviews: DataFrame, policies: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster reviewed companies by review volume, mean rating and premium using k-means."""
    companies = materialize(
        union_activity(reviews, policies)
        .groupBy("company_id")
        .agg(
            F.count("rating").alias("review_count"),
            F.avg("rating").alias("avg_rating"),
            F.zeroifnull(F.sum("premium_amount")).alias("premium_sum"),
        )
        .filter("review_count > 0")
    )
    features = [F.log1p("review_count"), F.col("avg_rating"), F.log1p("premium_sum")]
    scaled_features = _standardise_features(companies, features)
    if not scaled_features:
        return companies.withColumn("segment", F.lit(1))
    points = (
        companies.repartition(_SEGMENT_PARTITIONS, "company_id")
        .sortWithinPartitions("company_id")
        .withColumn("features", array_to_vector(F.array(*scaled_features)))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(points)
    segment = (F.col("prediction") + 1).alias("segment")
    return model.transform(points).select(*companies.columns, segment)


def _add_industry_excess_loss_rate(examples: DataFrame, base_rate: float) -> DataFrame:
    """Add ``industry_record``: the industry's smoothed training loss rate minus the base rate."""
    excess = (F.count_if("lost") - F.count("*") * base_rate) / (
        F.count("*") + _PRIOR_POLICIES
    )
    rates = (
        examples.filter("is_training")
        .groupBy("industry")
        .agg(excess.alias("industry_record"))
    )
    enriched = join_skewed(
        examples, materialize(rates), ["industry"], "policy_id", "left"
    )
    return enriched.fillna({"industry_record": 0.0})


def _fit_logistic_regression(
    training: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit a logistic regression and return it as a column expression, so scoring is a projection."""
    vectors = training.select(
        F.col(label_col).cast("double").alias("label"),
        array_to_vector(F.array(*feature_cols)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-4).fit(vectors)
    terms = (
        round(float(weight), _STABLE_DIGITS) * F.col(feature)
        for feature, weight in zip(feature_cols, model.coefficients.toArray())
    )
    log_odds = sum(terms, F.lit(round(model.intercept, _STABLE_DIGITS)))
    clipped = F.least(F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)), F.lit(_MAX_LOG_ODDS))
    return 1 / (1 + F.exp(-clipped))


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``, dropping constant features."""
    moments = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        F.round((feature - mean) / stddev, _STABLE_DIGITS)
        for feature, (mean, stddev) in zip(features, moments)
        if stddev is not None and stddev > 1e-12
    ]
