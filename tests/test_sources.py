"""Tests for file formats, scratch storage and load logs. All malformed files are synthetic."""

import json
import random
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart.session import run_concurrently, session_settings, with_settings
from starmart.sources import files, filesystem
from starmart.sources.deliveries import read_deliveries, read_delivery, read_lines
from starmart.sources.loads import (
    ExpiredLoadError,
    KeyedTable,
    LoadLog,
    PartitionedTable,
)
from starmart.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tests.support import (
    assert_same_rows,
    snapshot_files,
    make_df,
    get_query_plan,
    recorded_plans,
    collect_tuples,
)

TEXT_SCHEMA = "head string, n int, tail string"


def make_edge_case_rows():
    rng = random.Random(1)
    tokens = [
        *" \t\r\n\",\\#'a\x00\x1a\x85\u2028\ufeff\U0001f332",
        "\r\n",
        '""',
        "null",
        "\\N",
    ]

    def random_value():
        return rng.choice(
            [None, *("".join(rng.choices(tokens, k=k)) for k in range(6))]
        )

    pairs = [(random_value(), random_value()) for _ in range(3000)] + [
        ("x" * 200_000, "\r")
    ]
    pairs += [("".join(chars),) * 2 for chars in product(["", *'", \r\n\\a'], repeat=4)]
    return [(head, n, tail) for n, (head, tail) in enumerate(pairs)]


def test_json_lines_round_trip(spark, tmp_path):
    rows = make_edge_case_rows()
    files.write_jsonl(make_df(spark, TEXT_SCHEMA, rows), str(tmp_path))
    assert_same_rows(files.read_jsonl(spark, str(tmp_path), TEXT_SCHEMA), rows)
    lines = b"".join(part.read_bytes() for part in tmp_path.glob("*.json")).splitlines()
    assert all(list(json.loads(line)) == ["head", "n", "tail"] for line in lines)


def test_csv_round_trip(spark, tmp_path):
    rows = make_edge_case_rows()
    files.write_csv(make_df(spark, TEXT_SCHEMA, rows).repartition(20), str(tmp_path))
    assert_same_rows(
        files.read_csv(spark, str(tmp_path), TEXT_SCHEMA, keep_empty_text=True), rows
    )
    empty_as_null = [(head or None, n, tail or None) for head, n, tail in rows]
    assert_same_rows(files.read_csv(spark, str(tmp_path), TEXT_SCHEMA), empty_as_null)


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,2,3\n", "a,b\n1\n"])
def test_malformed_csv_fails_when_selecting_column_subset(spark, tmp_path, content):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.read_csv(spark, str(tmp_path), "a string, b string").select("a").collect()


def test_parquet_uses_zstd_and_overwrites_all_partitions(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for part in (1, 2):
            df = spark.range(3).withColumn("part", F.lit(part))
            files.write_parquet(df, str(tmp_path), partition_by=["part"])
    output_files = list(tmp_path.rglob("*.parquet"))
    assert {path.parent.name for path in output_files} == {"part=2"}
    assert (
        pq.read_metadata(output_files[0]).row_group(0).column(0).compression == "ZSTD"
    )


def test_deliveries_are_numbered_in_file_order(spark, tmp_path):
    ids = [f"E{n}" for n in random.Random(1).sample(range(6000), 6000)]
    for n in range(3):
        lines = (
            json.dumps({"event_id": e, "rating": 4.0}) for e in ids[2000 * n :][:2000]
        )
        (tmp_path / f"reviews_{n}.json").write_text("\n".join(lines))
    (tmp_path / "companies.json").write_text(
        '{"company_id": "C000001", "city": null}\n'
    )
    header = "\ufeffcompany_id,remark,policy_id,premium_amount,start_date,status"
    policies = f'{header}\r\nC1,x,P2,NA,,"a\nb"\r\nC1,y,P1,1,null,na\r\n'
    (tmp_path / "policies.csv").write_text(policies, encoding="utf-8")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        paths = (
            f"{tmp_path}/{name}"
            for name in ("companies.json", "reviews_*", "policies.csv")
        )
        feeds = read_deliveries(spark, *paths, multi_line=True)
        lines = read_lines(spark, f"{tmp_path}/reviews_*")
    reviews = sorted(
        collect_tuples(feeds["review_feed"].select("seq", "event_id", "rating"))
    )
    assert reviews == [(seq, event_id, "4.0") for seq, event_id in enumerate(ids, 1)]
    assert [
        json.loads(text)["event_id"] for _, _, text, _ in sorted(collect_tuples(lines))
    ] == ids
    assert sorted(collect_tuples(feeds["policy_feed"].drop("landed_on"))) == [
        (1, "P2", "C1", None, None, "a\nb"),
        (2, "P1", "C1", "1", None, "na"),
    ]


def test_csv_delivery_allows_reordered_columns_and_skips_malformed_file(
    spark, tmp_path, caplog
):
    header = "policy_id,company_id,premium_amount,start_date,status"
    (tmp_path / "1.csv").write_text(f"{header}\nP1,C1\n")
    (tmp_path / "2.csv").write_text(f'{header}\nP2,C2\n\n"P3\n')
    (tmp_path / "3.csv").write_text(
        ",".join(header.split(",")[::-1]) + "\nx,,4,C4,P4" * 5000
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        delivery = read_delivery(spark, "policy_feed", str(tmp_path))
    rows = [row[2:] for row in sorted(collect_tuples(delivery.feed))]
    assert rows == [
        ("P1", "C1", None, None, None),
        *[("P4", "C4", "4", None, "x")] * 5000,
    ]
    assert "2.csv: line 4 is malformed" in caplog.text


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer = Path(create_scratch_folder(spark, "table"))
    with scratch_scope():
        (inner,) = run_concurrently(
            spark, {"job": lambda: create_scratch_folder(spark, "table")}
        ).values()
        assert Path(inner).exists()
    assert outer.exists() and not Path(inner).exists()


def test_lookup_prunes_buckets_by_key(spark, tmp_path, cluster_like):
    KeyedTable(spark, str(tmp_path), "id bigint", "id", buckets=12).upsert(
        0, spark.range(500)
    )
    matched_df = KeyedTable(spark, str(tmp_path), "id bigint", "id").look_up(
        spark.range(7, 9)
    )
    assert sorted(collect_tuples(matched_df)) == [(7,), (8,)]
    assert len(matched_df.inputFiles()) <= 2 and "SortMergeJoin" not in get_query_plan(
        matched_df
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_glob_treats_folder_name_as_literal(spark, tmp_path):
    filesystem.write_text(spark, f"{tmp_path}/[a]/note.txt", "caf\xe9")
    (path,) = filesystem.glob_paths(spark, f"{tmp_path}/[a]", "*.txt")
    assert filesystem.read_text(spark, path) == "caf\xe9"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    jobs = {
        "failing": lambda: 1 / 0,
        "slower": lambda: counts.append(spark.range(9).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, jobs)
    assert counts == [9]


def test_load_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = LoadLog(spark, str(tmp_path), "id bigint")
    assert log.latest().collect() == []
    log.append(5, spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        log.append(3, spark.range(9).selectExpr("1 div (id - 8) AS id"))
    assert log.loads() == [5]

    log.append(3, spark.range(7, 8))
    files_before = snapshot_files(tmp_path)
    log.append(5, spark.range(100))
    assert snapshot_files(tmp_path) == files_before
    assert (log.loads(), collect_tuples(log.latest())) == ([5, 3], [(7,)])


@pytest.mark.parametrize(
    "second", ["000000002_load_9", "000000000_load_9", "000000001_load_5"]
)
def test_load_log_rejects_missing_or_duplicate_commits(spark, tmp_path, second):
    for folder in ("000000000_load_5", second):
        filesystem.write_text(spark, f"{tmp_path}/{folder}/_COMMITTED", "")
    with pytest.raises(RuntimeError, match="missing or stored twice"):
        LoadLog(spark, str(tmp_path), "id bigint").loads()


def test_keyed_table_upserts_match_dict_updates_across_snapshots(spark, tmp_path):
    rng = random.Random(1)
    expected = {}
    schema = "key int, value int"
    for load_no in rng.sample(range(8), 8):
        table = KeyedTable(spark, str(tmp_path), schema, "key", snapshot_every=3)
        updates = dict.fromkeys(rng.sample(range(20), 6), load_no)
        table.upsert(load_no, make_df(spark, schema, updates.items()))
        expected |= updates
        assert_same_rows(table.current(), list(expected.items()))
    assert len({Path(path).parents[1] for path in table.current().inputFiles()}) == 3


def list_parquet_folders(root):
    return sorted(
        {str(file.parent.relative_to(root)) for file in root.rglob("*.parquet")}
    )


def test_keyed_table_expires_loads_superseded_by_old_snapshot(spark, tmp_path):
    table_args = (spark, str(tmp_path), "id bigint", "id")
    table = KeyedTable(*table_args, snapshot_every=2, buckets=1, retained_loads=1)
    for load_no in range(6):
        previous_df = table.current()
        table.upsert(load_no, spark.range(load_no, load_no + 1, 1, 1))
        assert previous_df.count() == load_no
    assert list_parquet_folders(tmp_path) == [
        "changes/000000004_load_4/_part=0",
        "changes/000000005_load_5/_part=0",
        "snapshots/000000001_load_3/_part=0",
        "snapshots/000000002_load_5/_part=0",
    ]

    reopened = KeyedTable(*table_args)
    reopened.upsert(0, spark.range(100))
    assert reopened.buckets == 1
    assert_same_rows(reopened.current(), [(n,) for n in range(6)])
    with pytest.raises(ExpiredLoadError):
        reopened.written_by(3)


def test_writer_expires_only_its_own_superseded_partitions(spark, tmp_path):
    table_args = (spark, str(tmp_path), "id bigint", "id % 2")
    PartitionedTable(*table_args).replace(0, spark.range(0, 2, 1, 1), [0, 1])
    table = PartitionedTable(*table_args, retained_loads=1)
    table.replace(1, spark.range(10, 12, 1, 1), [0, 1])
    for load_no in (2, 3):
        table.replace(load_no, spark.range(10 * load_no, 10 * load_no + 1, 1, 1), [0])
    assert list_parquet_folders(tmp_path) == [
        "000000000_load_0/_part=0",
        "000000000_load_0/_part=1",
        "000000001_load_1/_part=1",
        "000000002_load_2/_part=0",
        "000000003_load_3/_part=0",
    ]

    reader = PartitionedTable(*table_args)
    assert_same_rows(reader.read(), [(11,), (30,)])
    assert_same_rows(reader.read(as_of=2), [(11,), (20,)])
    with pytest.raises(ExpiredLoadError):
        reader.read(as_of=1)


def test_lines_are_numbered_without_shuffle(spark, tmp_path, cluster_like):
    texts = [f"line {n}" for n in range(3000)]
    for name, part in {
        "a": texts[:5],
        "b": [],
        "c": texts[5:2900],
        "d": texts[2900:],
    }.items():
        (tmp_path / name).write_text("\n".join(part))
    conf = {
        "spark.sql.files.maxPartitionBytes": "8000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, conf), recorded_plans(spark) as plans:
        lines = collect_tuples(
            read_lines(spark, str(tmp_path)).select("seq", "line_text")
        )
    assert sorted(lines) == list(enumerate(texts, 1))
    assert not any("Sort" in plan for plan in plans if "value#" in plan)


def test_session_with_overridden_checkpoint_dir_can_be_cloned(spark, tmp_path):
    session = spark.newSession()
    # Mimic how ``getOrCreate`` applies its options to an existing session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    configured_df = with_settings(
        session.range(3), {"spark.sql.shuffle.partitions": "5"}
    )
    assert configured_df.count() == 3
    assert configured_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "5"
    with pytest.raises(AnalysisException, match="CANNOT_MODIFY_CONFIG"):
        with_settings(spark.range(3), {"spark.checkpoint.dir": str(tmp_path)})


@pytest.mark.parametrize(
    "write", [files.write_parquet, files.write_jsonl, files.write_csv]
)
def test_write_counted_returns_zero_for_empty_input(spark, tmp_path, write):
    for empty_df in (
        spark.range(5).limit(0),
        spark.range(5).distinct().filter("hash(id) = 0"),
    ):
        assert files.write_counted(write, empty_df, str(tmp_path)) == 0


def test_write_counted_preserves_cache_and_keeps_session_serializable(spark, tmp_path):
    cached_df = spark.range(7).cache()
    assert files.write_counted(files.write_parquet, cached_df, str(tmp_path)) == 7
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
    java_io = spark._jvm.java.io
    java_io.ObjectOutputStream(java_io.ByteArrayOutputStream()).writeObject(
        spark._jsparkSession
    )
