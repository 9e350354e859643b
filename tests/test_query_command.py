import pyarrow.parquet as pq
import pytest

from starmart.queries import discover_queries
from starmart.queries.__main__ import main
from tests.support import assert_same_rows, run_named_sql


def test_lists_all_queries_with_descriptions(capsys):
    main([])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.usefixtures("spark")
def test_writes_result_without_overwriting_existing_output(small_data, tmp_path):
    arguments = [
        "check_one_current",
        "--data",
        small_data,
        "--output",
        f"{tmp_path}/result",
    ]
    main(arguments)
    assert_same_rows(
        pq.read_table(tmp_path / "result"),
        run_named_sql("check_one_current", small_data),
    )
    with pytest.raises(SystemExit):
        main(arguments)


@pytest.mark.parametrize("arguments", [["dim_date"], ["no_such_query", "--data", "x"]])
def test_rejects_missing_arguments_or_unknown_query(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
