"""Tests for warehouse business rules, using synthetic cases small enough to verify by hand."""

from datetime import date, datetime

import pytest

from starmart.operators import quality
from starmart.queries import checks, cleaning, modelling, reporting
from starmart.sources.tables import InputTables
from starmart.warehouse import audit, report
from starmart.warehouse.archive import ARCHIVE
from starmart.warehouse.marts import PREMIUM_MART, RATING_MART, TOP_MART
from tests.support import assert_same_rows, delivered, make_df, collect_tuples

COMPANY_ID = "C000001"


def company(
    city="Ashby",
    at="2020-01-01",
    name="Alder",
    company_id=COMPANY_ID,
    industry="Farming",
):
    return company_id, name, industry, city, at


def review(event_id, rating="4", on="2025-01-01", channel="web", company_id=COMPANY_ID):
    return event_id, company_id, rating, on, channel


def policy(policy_id, premium="10", on="2025-01-01", status="active"):
    return policy_id, COMPANY_ID, premium, on, status


def test_clean_companies_normalizes_ids_and_fills_defaults(spark, inputs):
    companies = delivered(
        (" c000001 ", None, "  ", None, "2020-01-01"),
        (COMPANY_ID, "Unknown Company", "", "Unknown", "2020-01-01T02:00+02:00"),
        *(company(company_id=invalid_id) for invalid_id in ("C1", "C0000001", None)),
        company(at="2020-02-30"),
    )
    assert collect_tuples(
        cleaning.clean_companies(spark, inputs(company_feed=companies))
    ) == [(2, COMPANY_ID, "Unknown Company", "", "Unknown", datetime(2020, 1, 1))]


def test_reviews_are_deduplicated_to_last_arrival_before_validation(spark, inputs):
    reviews = delivered(
        review("older date wins", "5", "2025-02-01"),
        review("older date wins", "2", "2025-01-01"),
        review("withdrawn", "5"),
        review(" withdrawn", "6"),
        review("cut", "4.7", channel=" Call  Center "),
        review("too high", "5.5"),
        review(None, channel=None),
        review("orphan", company_id="C000002"),
    )
    companies = delivered(company(), company(company_id="C000002", at="never"))
    clean_df = cleaning.clean_reviews(
        spark, inputs(company_feed=companies, review_feed=reviews)
    )
    assert_same_rows(
        clean_df.select("event_id", "rating", "channel"),
        [("older date wins", 2, "web"), ("cut", 4, "call_center"), ("None", 4, "none")],
    )


def test_clean_policies_keeps_unknown_status_and_drops_invalid_premium(spark, inputs):
    policies = delivered(
        policy("a", "0.01", status=" ACTIVE "),
        policy(None, status="lapsed"),
        policy("", status="in_review"),
        policy(" ", status=None),
        *(
            policy(f"bad {premium}", premium)
            for premium in ("0", "-100", "NaN", "", None)
        ),
    )
    data_dir = inputs(company_feed=delivered(company()), policy_feed=policies)
    assert_same_rows(
        cleaning.clean_policies(spark, data_dir).select("policy_id", "status"),
        [("a", "active"), ("nan", "unknown"), ("", "unknown")],
    )


@pytest.fixture
def movers(inputs):
    city_history = {
        "C000001": ["A 2025-03-01", "A 2025-04-01", "B 2025-06-01", "A 2025-09-01"],
        "C000002": ["A 2020-05-05", "B 2025-06-01T08:00", "C 2025-06-01T17:00"],
        "C000003": ["A 2025-02-01T08:00", "B 2025-02-01T09:00", "A 2025-02-01T10:00"],
        "C000004": ["A 2025-02-01", "B 2025-03-01T09:00", "A 2025-03-01T10:00"],
    }
    reviews = [
        review("before founding", on="2025-01-01"),
        review("last minute", on="2025-05-31T23:59"),
        review("moving day", on="2025-05-31T23:59-00:01"),
        review("two moves that day", on="2025-06-01", company_id="C000002"),
        review("before a busy first day", on="2025-01-15", company_id="C000003"),
        review("before an undone move", on="2025-02-15", company_id="C000004"),
    ]
    companies = (
        company(*entry.split(), company_id=key)
        for key in city_history
        for entry in city_history[key]
    )
    return inputs(company_feed=delivered(*companies), review_feed=delivered(*reviews))


def test_dim_company_builds_scd2_versions(spark, movers):
    columns = [
        "company_key",
        "company_id",
        "city",
        "string(valid_from)",
        "string(valid_to)",
    ]
    assert sorted(
        collect_tuples(modelling.dim_company(spark, movers).selectExpr(columns))
    ) == [
        (1, "C000001", "A", "2025-01-01", "2025-05-31"),
        (2, "C000001", "B", "2025-06-01", "2025-08-31"),
        (3, "C000001", "A", "2025-09-01", None),
        (4, "C000002", "A", "2020-05-05", "2025-05-31"),
        (5, "C000002", "B", "2025-06-01", "2025-05-31"),
        (6, "C000002", "C", "2025-06-01", None),
        (7, "C000003", "B", "2025-01-01", "2025-01-31"),
        (8, "C000003", "A", "2025-02-01", None),
        (9, "C000004", "A", "2025-01-01", "2025-02-28"),
        (10, "C000004", "B", "2025-03-01", "2025-02-28"),
        (11, "C000004", "A", "2025-03-01", None),
    ]


def test_reviews_join_to_company_version_as_of_review_date(spark, movers):
    fact_df = modelling.fact_review(spark, movers)
    wide_df = modelling.export_wide_reviews(spark, movers)
    assert_same_rows(
        fact_df.join(wide_df, "event_id").select(
            "event_id", "company_key", "city", "is_current"
        ),
        [
            ("before founding", 1, "A", False),
            ("last minute", 1, "A", False),
            ("moving day", 2, "B", False),
            ("two moves that day", 6, "C", True),
            ("before a busy first day", 7, "B", False),
            ("before an undone move", 9, "A", False),
        ],
    )


def test_dim_date_spans_both_fact_tables(spark, inputs):
    data_dir = inputs(
        company_feed=delivered(company()),
        review_feed=delivered(
            review("a", on="2025-12-28"), review("b", "9", on="2020-01-01")
        ),
        policy_feed=delivered(policy("a", on="2026-01-01")),
    )
    days = sorted(collect_tuples(modelling.dim_date(spark, data_dir)))
    assert len(days) == 5
    assert days[1] == (20251229, date(2025, 12, 29), 2025, 12, 29, 1, "Monday")


@pytest.mark.parametrize(
    ("change", "expected"),
    [({"city": "Bay"}, [(COMPANY_ID, "Alder", 4.0, 6)]), ({"name": "Birch"}, [])],
)
def test_name_change_splits_company_on_leaderboard(spark, inputs, change, expected):
    days = ["2025-11-01"] + ["2025-11-02"] * 3 + ["2026-01-31"] * 3
    data_dir = inputs(
        company_feed=delivered(company(), company(at="2025-12-01", **change)),
        review_feed=delivered(*(review(str(n), on=day) for n, day in enumerate(days))),
        policy_feed=delivered(policy("later than any review", on="2027-01-01")),
    )
    assert (
        collect_tuples(reporting.top_companies_by_rating_last_90_days(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize(("invalid", "passed"), [(1, True), (2, False)])
def test_row_count_bounds_are_inclusive(spark, inputs, invalid, passed):
    reviews = delivered(
        *(review(str(n), "6" if n < invalid else "3") for n in range(50))
    )
    data_dir = inputs(company_feed=delivered(company()), review_feed=reviews)
    result_df = checks.check_row_counts(spark, data_dir)
    assert ("fact_review", 50, 50 - invalid, passed) in collect_tuples(result_df)


def test_every_audit_check_detects_violations(spark, awkward_data):
    findings = audit.audit_star(InputTables(spark, awkward_data), ARCHIVE).collect()
    assert len(findings) == 22
    assert all(finding.violations > 0 for finding in findings)


def test_repaired_history_passes_scd2_checks(spark, awkward_data):
    repaired_df = checks.repair_company_history(spark, awkward_data)
    assert quality.find_gaps_and_overlaps(
        repaired_df, "company_id", ["valid_from"]
    ).isEmpty()
    assert quality.find_current_version_violations(repaired_df, "company_id").isEmpty()
    assert repaired_df.select("company_key").distinct().count() == repaired_df.count()


@pytest.fixture
def marts(spark):
    ratings = [("", 5.0, 1), ("b", 4.0, 2), ("a", 4.0, 2), ("c", 4.0, 3)]
    premiums = [("x", 2025, 1, 1.5, 1), ("X", 2025, 1, 2.0, 1), ("x", 2025, 2, 4.0, 2)]
    premium_schema = (
        "city string, year int, month int, premium_sum double, policy_count bigint"
    )
    top_companies = [
        (COMPANY_ID, "Old name", 5.0, 9),
        (COMPANY_ID, "New name", 4.0, 10),
    ]
    return {
        RATING_MART.name: make_df(spark, RATING_MART.schema, ratings),
        PREMIUM_MART.name: make_df(spark, premium_schema, premiums),
        TOP_MART.name: make_df(spark, TOP_MART.schema, top_companies),
    }


@pytest.mark.parametrize(
    ("chosen", "expected"), [(None, "cab"), (["b", "b", "absent", "c"], "cb"), ([], "")]
)
def test_rating_view_filters_by_industry(marts, chosen, expected):
    view = report.rating_view(marts[RATING_MART.name], chosen)
    assert_same_rows(view.select("position", "industry"), list(enumerate(expected, 1)))


def test_premium_views_filter_by_city(marts):
    premiums = marts[PREMIUM_MART.name]
    assert_same_rows(
        report.premium_pivot(premiums, ["x", "absent", "X"]),
        [
            (date(2025, 1, 1), 1.5, None, 2.0, None, None),
            (date(2025, 2, 1), 4.0, *[None] * 4),
        ],
    )
    assert report.premium_timeseries(premiums, ["X"]).count() == 1
    assert report.premium_timeseries(premiums, []).count() == 0


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (report.Filters(), (3, 7.5, 1)),
        (report.Filters(["a"], ["x"], 1), (1, 5.5, 2)),
        (report.Filters([], [], 99), (0, 0.0, 0)),
    ],
)
def test_kpi_tiles_apply_filters(marts, filters, expected):
    assert collect_tuples(report.kpi_tiles(marts, filters)) == [expected]
