"""Helpers for building small inputs and comparing results."""

import io
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart import queries
from starmart.operators.skew import HOT_KEY_SETTING
from starmart.sources import filesystem
from starmart.sources.tables import INPUT_SCHEMAS

# Multiple shuffle partitions, no auto-broadcast, a low hot-key threshold, a time zone far from UTC.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Santiago",
    HOT_KEY_SETTING: "7",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def recorded_plans(spark):
    """Yield a list capturing the physical plans of DataFrames written or collected in the block."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    with mock.patch.multiple(
        df_class,
        write=property(with_plan_capture(df_class.write.fget)),
        collect=with_plan_capture(df_class.collect),
        toArrow=with_plan_capture(df_class.toArrow),
    ):
        yield plans


def count_rows_read(spark, job):
    """Run ``job`` and return how many rows its tasks read from files."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {n for job_info in job_infos for n in job_info.stageIds}
    # Some stages may be missing: skipped stages are evicted from the status store first.
    return sum(
        store.lastStageAttempt(n).inputRecords()
        for n in stage_ids
        if tracker.getStageInfo(n)
    )


def fail_before_commit(dir_name):
    """Simulate a crash after a load writes its files under ``dir_name`` but before it commits."""
    write_text = filesystem.write_text

    def write_or_fail(spark, path, text):
        if f"/{dir_name}/" in path:
            raise InterruptedError("stopped before the commit")
        write_text(spark, path, text)

    return mock.patch.object(filesystem, "write_text", write_or_fail)


def make_arrow_table(schema, rows):
    fields = [column.split() for column in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, _ARROW_TYPES[data_type])
            for (name, data_type), values in zip(fields, columns, strict=True)
        }
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, list(rows)), schema)


def delivered(*records, landed_on=date(2025, 1, 1), first_seq=1):
    """Build feed rows by prepending a sequence number and landing date to five-field records."""
    return [(seq, landed_on, *fields) for seq, fields in enumerate(records, first_seq)]


def feed(spark, table_name, rows):
    return make_df(spark, INPUT_SCHEMAS[table_name], rows)


def write_inputs(data_dir, **tables):
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_named_sql(query_name, data_dir):
    """Run the named reference query in DuckDB and return an Arrow table."""
    return run_sql(queries.load_expected_sql(query_name), data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a tolerance for floats only."""

    def sort_rows(rows):
        def sort_key(row):
            exact_values = [
                value
                for value in row
                if value is not None and not isinstance(value, float)
            ]
            return repr(exact_values), repr(
                [f"{v:.6e}" if isinstance(v, float) else v for v in row]
            )

        return sorted(
            rows if isinstance(rows, list) else collect_tuples(rows), key=sort_key
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, 1e-12, 1e-8) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def snapshot_files(root_dir):
    """Map each file under ``root_dir`` to its contents, for detecting changes."""
    return {
        path: path.read_bytes() for path in Path(root_dir).rglob("*") if path.is_file()
    }
