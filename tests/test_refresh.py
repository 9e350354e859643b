"""Test the stored output of the layer jobs, especially on failure. Corrupt files are synthetic."""

import csv
import gzip
import json
import re
import shutil
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import functions as F

from starmart.__main__ import main
from starmart.plans import bronze, gold, marts, silver
from starmart.plans.migration import migrate_archive
from starmart.plans.refresh import count_outputs, read_layer, reconcile_layers, refresh
from starmart.session import session_settings
from starmart.sources.layers import IncompleteLayerError, Layer
from starmart.sources.tables import FEED_FIELDS, InputTables
from starmart.warehouse.audit import audit_star
from starmart.warehouse.gold import build_dimensions, build_star
from starmart.warehouse.marts import MART_SQL_DIR, MARTS, TOP_MART
from tests.support import (
    assert_same_rows,
    run_named_sql,
    delivered,
    snapshot_files,
    make_df,
    get_query_plan,
    recorded_plans,
    count_rows_read,
    collect_tuples,
)

POLICY_HEADER = ",".join(["seq", "landed_on", *FEED_FIELDS["policy_feed"]])

# Synthetic records: many valid rows, then duplicated rows with null, empty and multi-line values.
COMPANY_RECORDS = delivered(("C000001", "Alder", "Farming", "Ashby", "2020-01-01"))
VALID_ROWS = [(f"R{n}", "C000001", "4", "2025-01-10", "active") for n in range(3000)]
EDGE_CASE_ROWS = [
    (None,) * 5,
    ("",) * 5,
    ('a\r\n"b', "C000001", "3", "2025-01-12", None),
]
RECORDS = (
    delivered(*VALID_ROWS)
    + delivered(*EDGE_CASE_ROWS, first_seq=len(VALID_ROWS) + 1) * 2
)


@pytest.fixture(scope="module")
def built(spark, awkward_data, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("built")
    refresh(spark, str(warehouse_dir), "all", InputTables(spark, awkward_data))
    return warehouse_dir


@pytest.fixture
def root(built, tmp_path):
    """Return a copy of the fully built warehouse that the test can safely modify."""
    return shutil.copytree(built, tmp_path / "root")


def published(spark, root, layer, table):
    return root / Layer(spark, str(root), layer).readable_path(table)


def read_csv_rows(csv_dir):
    headers, rows = set(), []
    for part in sorted(csv_dir.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *body = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += body
    (header,) = headers
    return list(header), rows


def assert_matches_full_build(spark, root, data_dir):
    for name, df in silver.read_silver(spark, str(root)).items():
        assert_same_rows(df, run_named_sql(f"clean_{name}", data_dir))
    for name, df in gold.read_gold(spark, str(root)).items():
        assert_same_rows(df, run_named_sql(name, data_dir))
    for name, csv_df in marts.read_report_marts(spark, str(root)).items():
        parquet_df = marts.read_mart(spark, str(root), name)
        assert parquet_df.dtypes == csv_df.dtypes
        assert_same_rows(parquet_df, run_named_sql(name, data_dir))
        assert_same_rows(csv_df, parquet_df)


def test_interrupted_refresh_leaves_previous_gold_readable(
    spark, root, small_data, awkward_data
):
    def interrupt(table):
        if table == "dim_company":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        refresh(
            spark,
            str(root),
            "all",
            InputTables(spark, small_data),
            on_gold_written=interrupt,
        )
    unpublished_df = spark.read.parquet(f"{root}/gold/b/dim_company")
    assert_same_rows(unpublished_df, run_named_sql("dim_company", small_data))
    for name, df in gold.read_gold(spark, str(root)).items():
        assert_same_rows(df, run_named_sql(name, awkward_data))

    silver_before = snapshot_files(root / "silver")
    refresh(spark, str(root), "gold")
    assert not any(row.balanced for row in reconcile_layers(spark, str(root)).collect())
    refresh(spark, str(root), "marts")
    assert snapshot_files(root / "silver") == silver_before
    assert_matches_full_build(spark, root, small_data)


def test_refresh_is_idempotent(spark, root, awkward_data):
    counts = refresh(spark, str(root), "all", InputTables(spark, awkward_data))
    reported = [
        (layer, *table_count)
        for layer in counts
        for table_count in counts[layer].items()
    ]
    assert_same_rows(reported, run_named_sql("refresh_all", awkward_data))
    assert_matches_full_build(spark, root, awkward_data)
    assert_same_rows(
        count_outputs(spark, str(root)), run_named_sql("refresh_all", awkward_data)
    )


@pytest.mark.parametrize(
    ("stage", "error"),
    [("platinum", ValueError), ("bronze", ValueError), ("gold", IncompleteLayerError)],
)
def test_unknown_stage_or_missing_input_writes_nothing(spark, tmp_path, stage, error):
    with pytest.raises(error):
        refresh(spark, str(tmp_path), stage)
    assert not snapshot_files(tmp_path)


@pytest.mark.parametrize(
    ("table", "content", "message"),
    [
        ("reviews", '{"seq": 1, "event_id": "cut', "MALFORMED_RECORD"),
        (
            "companies",
            '{"company_id": "C000001", "created_at": "2020-01-01"}',
            "has no seq",
        ),
        ("policies", f"{POLICY_HEADER}\n1,,,,,,,", "MALFORMED"),
    ],
)
def test_malformed_bronze_file_fails_silver_refresh(
    spark, root, table, content, message
):
    (published(spark, root, "bronze", table) / "extra").write_text(content)
    before = snapshot_files(published(spark, root, "silver", ""))
    with pytest.raises(Exception, match=message):
        refresh(spark, str(root), "silver")
    assert snapshot_files(published(spark, root, "silver", "")) == before


def test_leaderboard_prunes_month_partitions(spark, built):
    star = gold.read_gold(spark, str(built), with_months=True)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(
            marts.run_sql_marts(spark, star, MART_SQL_DIR)[TOP_MART.name]
        )
    scans = re.findall(
        r"PartitionFilters: \[(.*?)\], Pushed.*ReadSchema: struct<date_key", plan
    )
    assert len(scans) >= 2 and all("month_key" in filters for filters in scans)


def test_migration_writes_valid_star_and_reconciles_row_counts(
    spark, awkward_data, tmp_path
):
    archive = InputTables(spark, awkward_data)
    outcomes = migrate_archive(spark, str(tmp_path), archive).collect()
    assert (
        audit_star(gold.read_gold(spark, str(tmp_path)))
        .filter("violations > 0")
        .isEmpty()
    )
    for fact in ("review", "premium"):
        migrated_count = sum(
            row.copies
            for row in outcomes
            if (row.fact, row.outcome) == (fact, "migrated")
        )
        quarantined_df = spark.read.parquet(
            str(published(spark, tmp_path, "quarantine", f"archive_{fact}"))
        )
        assert set(quarantined_df.columns) == {
            *archive[f"archive_{fact}"].columns,
            "reason",
        }
        assert (
            migrated_count + quarantined_df.count()
            == archive[f"archive_{fact}"].count()
        )


@pytest.mark.parametrize(
    ("missing", "reader"),
    [
        ("policies", bronze.read_bronze),
        (f"{TOP_MART.name}.csv", marts.read_report_marts),
        (f"{TOP_MART.name}.csv", count_outputs),
    ],
)
def test_missing_table_error_includes_table_name(
    spark, built, tmp_path, missing, reader
):
    partial_root = shutil.copytree(
        built, tmp_path / "root", ignore=shutil.ignore_patterns(missing)
    )
    with pytest.raises(FileNotFoundError, match=missing):
        reader(spark, str(partial_root))


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        (
            "dim_channel",
            lambda df: df.filter("channel_key > 1"),
            "review.channel_key .* 1 missing",
        ),
        (
            "fact_policy_premium",
            lambda df: df.withColumn("date_key", F.lit(None).cast("int")),
            "fact_policy_premium.date_key has [1-9]",
        ),
        (
            "fact_review",
            lambda df: df.filter("review_key > 1"),
            "fact_review has .* rows instead",
        ),
    ],
)
def test_quality_gate_failure_leaves_layer_unchanged(
    spark, built, root, table, damage, message
):
    star = gold.read_gold(spark, str(built))
    fact_rows = {"fact_review": star["fact_review"].count()}
    before = snapshot_files(root)
    invalid_star = {**star, table: damage(star[table])}
    with pytest.raises(gold.QualityGateError, match=message):
        gold.publish_star(spark, str(root), invalid_star, fact_rows=fact_rows)
    assert snapshot_files(root) == before


def test_review_dropped_between_silver_and_gold_fails_quality_gate(spark, built, root):
    orphan_df = silver.read_silver(spark, str(built))["reviews"].limit(1)
    orphan_df = orphan_df.withColumn("company_id", F.lit("C777777"))
    orphan_df.write.parquet(str(published(spark, root, "silver", "reviews")), "append")
    before = snapshot_files(root / "gold")
    with pytest.raises(gold.QualityGateError, match="fact_review has .* rows instead"):
        refresh(spark, str(root), "gold")
    assert snapshot_files(root / "gold") == before


@pytest.mark.parametrize(
    ("sql", "error"),
    [
        ("SELECT * FROM a_fine_mart", AnalysisException),
        ("SELECT 1 div (review_key - 7) AS x FROM fact_review", ArithmeticException),
    ],
)
def test_no_marts_are_published_if_one_fails(spark, root, tmp_path, sql, error):
    (tmp_path / "a_fine_mart.sql").write_text("SELECT * FROM dim_channel")
    (tmp_path / "broken.sql").write_text(sql)
    before = snapshot_files(root)
    with pytest.raises(error):
        refresh(spark, str(root), "marts", sql_dir=str(tmp_path))
    assert snapshot_files(root) == before


@pytest.mark.usefixtures("cluster_like")
def test_custom_mart_is_published_in_query_order(spark, root, tmp_path):
    query = "SELECT review_key AS position, array(1) AS `a.b` FROM fact_review ORDER BY 1 DESC;\n"
    (tmp_path / "newest_first.sql").write_text(query)
    (tmp_path / "nothing.sql").write_text(
        "SELECT rating FROM fact_review WHERE rating > 5"
    )
    refresh(spark, str(root), "marts", sql_dir=str(tmp_path))

    header, rows = read_csv_rows(published(spark, root, "marts", "newest_first.csv"))
    assert header == ["position", "a.b"]
    assert rows == [[str(key), "[1]"] for key in range(len(rows), 0, -1)]
    assert read_csv_rows(published(spark, root, "marts", "nothing.csv")) == (
        ["rating"],
        [],
    )
    *preview, empty_summary = sorted(
        collect_tuples(marts.read_summary(spark, str(root)))
    )
    assert empty_summary == ("nothing", 0, "Nothing", 0, None)
    assert [(*row[1:4], json.loads(row[4])) for row in preview] == [
        (n + 1, "Newest First", len(rows), {"position": len(rows) - n, "a.b": [1]})
        for n in range(10)
    ]


def test_built_in_marts_are_readable_as_standard_csv(spark, built):
    for mart in MARTS:
        header, rows = read_csv_rows(
            published(spark, built, "marts", f"{mart.name}.csv")
        )
        ordered_df = marts.read_mart(spark, str(built), mart.name).orderBy(
            *mart.order()
        )
        assert header == ordered_df.columns
        assert [(row[0],) for row in rows] == collect_tuples(
            ordered_df.select(mart.label)
        )


def test_leaderboard_export_preserves_order_and_special_characters(spark, tmp_path):
    name = ' "Caf\xe9",\r\nLtd '
    rows = [("C3", "Last", 3.0, 9), ("C1", "Too few", 5.0, 6), ("C2", name, 4.5, 7)]
    marts.export_top_companies(
        make_df(spark, TOP_MART.schema, rows), str(tmp_path), min_reviews=7
    )
    assert read_csv_rows(tmp_path)[1] == [
        ["C2", name, "4.5", "7"],
        ["C3", "Last", "3.0", "9"],
    ]


def test_quarantine_preserves_raw_rows(spark, awkward_data, tmp_path):
    feeds = InputTables(spark, awkward_data)
    silver.quarantine_rows(feeds, str(tmp_path))
    raw_rows = {
        (name, row.seq): row.asDict()
        for name in FEED_FIELDS
        for row in feeds[name].collect()
    }
    quarantined_rows = spark.read.parquet(str(tmp_path)).collect()
    assert quarantined_rows
    for row in quarantined_rows:
        actual = {"seq": row.seq, "landed_on": row.landed_on, **row.delivered}
        assert actual == raw_rows[row.feed, row.seq]


def test_only_unreleased_early_arriving_records_are_stored(
    spark, awkward_data, tmp_path
):
    early_df = silver.hold_early_arriving_records(
        InputTables(spark, awkward_data), str(tmp_path)
    )
    stored_df = spark.read.parquet(str(tmp_path))
    assert 0 < stored_df.dropna().count() == stored_df.count() < early_df.count()
    pending_df = early_df.filter("released_on IS NULL")
    assert_same_rows(
        stored_df.select("feed", "record_id"), pending_df.select("feed", "record_id")
    )


def test_cli_processes_generated_feeds_end_to_end(spark, tmp_path, capsys):
    main(["all", "--root", str(tmp_path), "--generate", "2000", "50000", "10000"])
    assert "fact_policy_premium" in capsys.readouterr().out
    counts = {
        row[:2]: row[2] for row in collect_tuples(count_outputs(spark, str(tmp_path)))
    }
    bronze_counts = [
        counts["bronze", name] for name in ("companies", "reviews", "policies")
    ]
    assert bronze_counts == [2245, 50_650, 10_250]
    assert counts["gold", "dim_company"] > 2000
    assert 49_000 <= counts["gold", "fact_review"] < 50_000
    assert 9600 <= counts["gold", "fact_policy_premium"] < 10_000
    star = gold.read_gold(spark, str(tmp_path))
    assert star["dim_company"].filter("is_current").count() == 2000
    assert audit_star(star).filter("violations > 0").isEmpty()


@pytest.mark.parametrize(
    "arguments", [["all"], ["gold", "--tables", "x"], ["platinum"]]
)
def test_cli_rejects_invalid_arguments(tmp_path, arguments):
    with pytest.raises(SystemExit):
        main([*arguments, "--root", str(tmp_path)])


@pytest.mark.parametrize(
    ("feed", "header_lines"), [("review_feed", 0), ("policy_feed", 1)]
)
def test_bronze_files_are_compressed_with_bounded_row_counts(
    spark, tmp_path, feed, header_lines
):
    table = bronze.BRONZE_TABLES[feed]
    table.write(spark.range(0, 250_000, 1, 1), str(tmp_path))
    contents = (
        gzip.decompress(part.read_bytes()) for part in sorted(tmp_path.glob("part-*"))
    )
    assert [content.count(b"\n") - header_lines for content in contents] == [
        200_000,
        50_000,
    ]
    assert table.read(spark, str(tmp_path), "id bigint").distinct().count() == 250_000


def test_facts_are_partitioned_by_month_without_shuffle(spark, built, tmp_path):
    star = gold.read_gold(spark, str(built))
    with recorded_plans(spark) as plans:
        gold.publish_star(spark, str(tmp_path), star)
    write_plans = [plan for plan in plans if "AS month_key" in plan]
    assert len(write_plans) == 2 and not any("Exchange" in plan for plan in write_plans)
    stored_df = gold.read_gold(spark, str(tmp_path), with_months=True)["fact_review"]
    correctly_partitioned_df = stored_df.filter("month_key = date_key div 100").drop(
        "month_key"
    )
    assert_same_rows(correctly_partitioned_df, star["fact_review"])


def test_layers_reconcile_with_compressed_bronze(spark, built):
    parts = [part.read_bytes() for part in (built / "bronze").rglob("part-*")]
    assert 2 * sum(map(len, parts)) < sum(len(gzip.decompress(part)) for part in parts)
    assert [row.balanced for row in reconcile_layers(spark, str(built)).collect()] == [
        True,
        True,
    ]


def test_stages_report_row_counts_without_rereading_output(spark, inputs, tmp_path):
    data_dir = inputs(
        company_feed=COMPANY_RECORDS, review_feed=RECORDS, policy_feed=RECORDS
    )
    feeds, counts = InputTables(spark, data_dir), {}

    def count_scans(stage):
        rows_read = count_rows_read(
            spark, lambda: counts.update(refresh(spark, str(tmp_path), stage, feeds))
        )
        return round(rows_read / (2 * len(RECORDS)))

    assert [count_scans("bronze"), count_scans("silver")] == [1, 3]
    for stage, rows in (("bronze", len(RECORDS)), ("silver", len(VALID_ROWS) + 1)):
        stored_counts = {
            name: df.count()
            for name, df in read_layer(spark, str(tmp_path), stage).items()
        }
        assert (
            counts[stage]
            == stored_counts
            == {"companies": 1, "reviews": rows, "policies": rows}
        )


def test_gold_scans_silver_once_for_all_dimensions_and_counts(spark, root):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with recorded_plans(spark) as plans:
            gold.refresh_gold(spark, str(root))
    # The premium fact isn't materialized, so the quality gate and the write each evaluate it.
    for table, fact_scans in (("reviews", 1), ("policies", 2)):
        assert (
            len(re.findall(rf"/silver/[ab]/{table}\b", "".join(plans)))
            == 1 + fact_scans
        )


def test_dimensions_from_summary_match_dimensions_from_all_records(spark):
    # Synthetic records, all duplicated: the earliest has a null channel, another a null timestamp.
    times = [
        datetime(2024, 12, 30, 23, 59),
        None,
        datetime(2025, 1, 1),
        datetime(2025, 1, 2),
    ]
    rows = [
        (None, "C000001", 4, *rest) for rest in zip(times, [None, "", "web", "web"])
    ] * 2
    tables = {
        name: make_df(spark, schema, rows if name == "reviews" else [])
        for name, schema in silver.SILVER_SCHEMAS.items()
    }
    star = build_star(**tables)
    for name, expected in build_dimensions(**tables).items():
        assert_same_rows(star[name], expected)
    assert star["dim_date"].count() == 4
    assert_same_rows(star["dim_channel"], [(1, ""), (2, "web")])
