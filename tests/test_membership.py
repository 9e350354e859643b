"""Bitmap-prefiltered joins must match regular joins, even when the bitmap is saturated."""

import pytest

from starmart.operators import membership
from tests.support import assert_same_rows, make_df, get_query_plan

pytestmark = pytest.mark.usefixtures("cluster_like")

JOINS = {
    "left_semi": membership.rows_with_keys,
    "left_anti": membership.rows_without_keys,
}


@pytest.mark.parametrize("how", JOINS)
@pytest.mark.parametrize("words", [1, 1000])
def test_matches_regular_join_on_null_duplicate_and_colliding_keys(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(membership, "_WORDS", words)
    df = make_df(spark, "n int, id bigint", enumerate([None, 3, *range(-200, 200)]))
    keys_df = make_df(spark, "id int", zip([None, 3, 3, 999, *range(-60, 60, 3)]))
    assert_same_rows(
        JOINS[how](df, keys_df, "id"), df.join(keys_df, "id", how).select("n", "id")
    )


@pytest.mark.parametrize("how", JOINS)
def test_rows_are_prefiltered_before_shuffle(spark, how):
    plan = get_query_plan(JOINS[how](spark.range(1000), spark.range(10), "id"))
    shuffled_side = plan[plan.index("SortMergeJoin") :].partition("Range (0, 1000")[0]
    assert "BroadcastHashJoin" in shuffled_side.rpartition("Exchange")[2]
