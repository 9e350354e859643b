"""Test sketches against exact counts, and models against closed-form solutions and holdout data."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.analytics import estimates, models
from starmart.queries import estimates as queries
from starmart.session import session_settings
from starmart.warehouse.derived import Derived
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_named_sql,
    delivered,
    feed,
    collect_tuples,
)


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_companies(spark, data_dir):
    ids_by_group = defaultdict(list)
    for _, company_id, _, timestamp, channel in collect_tuples(
        run_named_sql("clean_reviews", data_dir)
    ):
        for group in product([channel, None], [timestamp.date().replace(day=1), None]):
            ids_by_group[group].append(company_id)
    actual = collect_tuples(queries.approx_active_companies(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(ids)) for key, ids in ids_by_group.items()],
    )
    for channel, month, _, estimate in actual:
        assert estimate >= 1
        assert estimate == pytest.approx(
            len(set(ids_by_group[channel, month])), rel=0.05, abs=2
        )


def test_active_companies_at_max_cardinality(spark):
    reviews_df = spark.range(10**6).selectExpr(
        "format_string('C%06d', id) AS company_id",
        "string(id % 3) AS channel",
        "timestamp_ntz'2025-01-01' AS review_date",
    )
    for row in estimates.estimate_active_companies(reviews_df).collect():
        assert row.company_estimate == pytest.approx(row.review_count, rel=0.05)


def test_premium_quantiles(spark, data_dir):
    by_industry = (
        run_named_sql("wide_policies", data_dir)
        .to_pandas()
        .groupby("industry")
        .premium_amount
    )
    actual = collect_tuples(queries.approx_premium_quantiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(by_industry.groups)
    for industry, count, minimum, *quantiles, maximum in actual:
        premiums = by_industry.get_group(industry).to_numpy()
        assert (count, minimum, maximum) == (
            len(premiums),
            premiums.min(),
            premiums.max(),
        )
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in premiums
            assert (premiums < value).sum() <= (probability + 0.005) * count + 1
            assert (premiums <= value).sum() >= (probability - 0.005) * count - 1


def assert_finds_hot_ids(actual, ids):
    exact_counts = Counter(ids)
    reported = {company_id: estimate for company_id, estimate, _ in actual}
    assert {total for _, _, total in actual} == {len(ids)}
    assert {
        key for key, count in exact_counts.items() if count * 100 >= len(ids)
    } <= reported.keys()
    for company_id, estimate in reported.items():
        assert exact_counts[company_id] * 200 >= len(ids)
        assert abs(estimate - exact_counts[company_id]) * 200 <= len(ids)


def test_hot_companies(spark, data_dir):
    rows = collect_tuples(
        run_named_sql("typed_records", data_dir)
        .select(["feed", "company_id"])
        .drop_null()
    )
    actual = collect_tuples(queries.approx_hot_companies(spark, data_dir))
    for feed_name in ("review_feed", "policy_feed"):
        ids = [company_id for source, company_id in rows if source == feed_name]
        assert_finds_hot_ids([row[1:] for row in actual if row[0] == feed_name], ids)


def test_hot_companies_when_cardinality_exceeds_sketch_capacity(spark):
    ids = [f"HOT{n}" for n in range(30)] * 1000 + [f"WARM{n}" for n in range(40)] * 499
    ids += [f"RARE{n}" for n in range(100_000 - len(ids))]
    random.Random(1).shuffle(ids)
    df = feed(
        spark, "review_feed", delivered(*((None, key, None, None, None) for key in ids))
    )
    assert_finds_hot_ids(collect_tuples(estimates.find_frequent_companies(df)), ids)


def test_channel_adjusted_ratings_match_ridge_regression(spark, data_dir):
    reviews = (
        run_named_sql("clean_reviews", data_dir).to_pandas().astype({"rating": "int64"})
    )
    design_matrix = pd.get_dummies(reviews[["company_id", "channel"]]).to_numpy(float)
    mean = reviews.rating.mean()
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(normal_matrix, design_matrix.T @ (reviews.rating - mean))
    totals = reviews.groupby("company_id").rating.agg(["count", "sum"])

    actual = sorted(collect_tuples(queries.channel_adjusted_ratings(spark, data_dir)))
    assert [row[:3] for row in actual] == list(totals.itertuples(name=None))
    assert [row[3] for row in actual] == pytest.approx(
        mean + effects[: len(totals)], abs=1e-8
    )


def roc_auc(scores, labels):
    ranks = scores.rank()[labels]
    num_positives = labels.sum()
    return (ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_lapse_model_meets_baselines_on_holdout_set(spark, medium_data):
    policies = run_named_sql("clean_policies", medium_data).to_pandas()
    policies = policies[policies.status.isin(["active", "lapsed", "cancelled"])]
    is_holdout = policies.start_date >= "2025-03-01"
    scored = queries.predict_policy_lapse(spark, medium_data).toPandas()
    assert sorted(scored.policy_id) == sorted(policies[is_holdout].policy_id)
    scored = scored.merge(policies, on="policy_id")
    assert (scored.lost == (scored.status != "active")).all()
    assert scored.probability.between(0, 1, inclusive="neither").all()

    premium_auc = roc_auc(scored.premium_amount, scored.lost)
    model_auc = roc_auc(scored.probability, scored.lost)
    assert model_auc >= max(premium_auc, 1 - premium_auc) - 0.01
    base_rate = (policies[~is_holdout].status != "active").mean()
    assert log_loss(scored.probability, scored.lost) < log_loss(base_rate, scored.lost)


def test_lapse_model_has_no_leakage_from_after_cutoff(spark, medium_data):
    tables = Derived.over(spark, medium_data)
    cutoff = date(2025, 3, 1)
    baseline_df = models.predict_policy_lapse(
        tables.policies, tables.reviews, tables.timeline, cutoff
    )
    flipped_status = F.expr(
        "if(start_date >= '2025-03-01' AND status = 'active', 'lapsed', status)"
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        perturbed_df = models.predict_policy_lapse(
            tables.policies.withColumn("status", flipped_status),
            tables.reviews.where("review_date < '2025-03-01'"),
            tables.timeline,
            cutoff,
        )
    assert_same_rows(perturbed_df.drop("lost"), baseline_df.drop("lost"))


def test_single_class_training_set_predicts_probability_one_half(spark, awkward_data):
    tables = Derived.over(spark, awkward_data)
    active_df = tables.policies.where("status = 'active'")
    scored_df = models.predict_policy_lapse(
        active_df, tables.reviews, tables.timeline, date(2025, 3, 1)
    )
    assert {row.probability for row in scored_df.collect()} == {0.5}


def test_segments_are_compact_and_deterministic(spark, medium_data):
    segments_df = queries.segment_companies(spark, medium_data)
    actual = segments_df.toPandas().sort_values(["review_count", "company_id"])
    points = np.c_[
        np.log1p(actual.review_count), actual.avg_rating, np.log1p(actual.premium_sum)
    ]
    points = (points - points.mean(0)) / points.std(0)
    assert set(actual.segment) == {1, 2, 3, 4, 5}

    def compute_inertia(clusters):
        return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)

    segments = [points[actual.segment == n] for n in range(1, 6)]
    distances = np.array(
        [((points - members.mean(0)) ** 2).sum(1) for members in segments]
    )
    assert (distances.argmin(0) + 1 == actual.segment).mean() >= 0.95
    assert compute_inertia(segments) < compute_inertia(np.array_split(points, 5))
    with session_settings(spark, CLUSTER_LIKE_CONF):
        assert_same_rows(queries.segment_companies(spark, medium_data), segments_df)


def test_segment_features_match_reference(spark, data_dir):
    ratings = (
        run_named_sql("clean_reviews", data_dir)
        .to_pandas()
        .groupby("company_id")
        .rating
    )
    premiums = (
        run_named_sql("clean_policies", data_dir)
        .to_pandas()
        .groupby("company_id")
        .premium_amount
    )
    expected = ratings.agg(["count", "mean"]).join(premiums.sum()).fillna(0)
    actual_df = queries.segment_companies(spark, data_dir).drop("segment")
    assert_same_rows(actual_df, list(expected.itertuples(name=None)))


def test_identical_companies_share_a_segment(spark, inputs):
    company_ids = ["C000001", "C000002"]
    data_dir = inputs(
        company_feed=delivered(
            *((key, "A", "B", "C", "2020-01-01") for key in company_ids)
        ),
        review_feed=delivered(
            *((key, key, "4", "2025-01-01", "web") for key in company_ids)
        ),
    )
    assert [
        row.segment for row in queries.segment_companies(spark, data_dir).collect()
    ] == [1, 1]
