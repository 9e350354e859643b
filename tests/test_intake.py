"""Test line parsing against Python reference parsers. The malformed lines are synthetic."""

import json
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from starmart.plans import intake
from starmart.queries import intake as queries
from starmart.sources.tables import FEED_FIELDS
from tests.support import assert_same_rows, feed, collect_tuples

pytestmark = pytest.mark.usefixtures("cluster_like")

NULL_TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
HEADER = ",".join(FEED_FIELDS["policy_feed"])


def extract_raw_json_members(line):
    """Extract the text of each member of a valid JSON object using the standard library decoder."""
    minified = re.sub(r'("(?:[^"\\]|\\.)*")|\s+', r"\1", line)
    members = {}
    pos = 1
    decode = json.JSONDecoder().raw_decode
    while pos < len(minified) - 1:
        key, colon_pos = decode(minified, pos)
        value, end = decode(minified, colon_pos + 1)
        members[key] = (
            value if isinstance(value, str | None) else minified[colon_pos + 1 : end]
        )
        pos = end + 1
    return members


def parse_json_record(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    values = list(map(extract_raw_json_members(line).get, FEED_FIELDS["review_feed"]))
    number = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (values[2] or "").strip()
    )
    values[2] = (
        float(number[0]) if number and abs(float(number[0])) < float("inf") else None
    )
    return values


def parse_csv_cells(line):
    cells = [""]
    for char in line:
        if char == "," and cells[-1].count('"') % 2 == 0:
            cells.append("")
        else:
            cells[-1] += char
    for n, cell in enumerate(cells):
        if '"' in cell:
            cells[n] = cell[1:-1].replace('""', '"')
            if cell != '"' + cells[n].replace('"', '""') + '"':
                return None
    return cells


def parse_csv_record(header, line):
    names, cells = parse_csv_cells(header.removeprefix("\ufeff")), parse_csv_cells(line)
    fields = FEED_FIELDS["policy_feed"]
    if not names or not cells or len(cells) > len(names) or set(fields) - set(names):
        return None
    cells += [""] * len(names)
    return [
        None if cells[names.index(f)] in NULL_TOKENS else cells[names.index(f)]
        for f in fields
    ]


def parse_source_files(data_dir, source):
    """Yield each file name with its records as ``(line number, seq, values or None)`` tuples."""
    lines_by_file = defaultdict(list)
    for seq, file_name, line in sorted(
        collect_tuples(pq.read_table(f"{data_dir}/{source}.parquet"))
    ):
        lines_by_file[file_name].append((len(lines_by_file[file_name]) + 1, seq, line))
    for file_name, lines in lines_by_file.items():
        non_blank = [entry for entry in lines if (entry[2] or "").strip()]
        if source == "review_lines":
            yield file_name, [
                (n, seq, parse_json_record(line)) for n, seq, line in non_blank
            ]
        else:
            yield file_name, [
                (n, seq, parse_csv_record(non_blank[0][2], line))
                for n, seq, line in non_blank[1:]
            ]


@pytest.fixture(params=["awkward_data", "medium_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("source", ["review_lines", "policy_lines"])
def test_parsed_records_match_reference(spark, data_dir, source):
    expected = [
        (seq, file_name, values is None, *(values or [None] * 5))
        for file_name, records in parse_source_files(data_dir, source)
        for _, seq, values in records
    ]
    assert {row[2] for row in expected} == {True, False}
    assert_same_rows(getattr(queries, f"read_{source}")(spark, data_dir), expected)


def test_file_validation_results_match_reference(spark, data_dir):
    expected = []
    for source in ("review_lines", "policy_lines"):
        for file_name, records in parse_source_files(data_dir, source):
            bad_lines = [line_no for line_no, _, values in records if values is None]
            stats = (len(records), len(bad_lines), min(bad_lines, default=None))
            expected.append(
                (
                    source,
                    file_name,
                    *stats,
                    not bad_lines,
                    0 if bad_lines else len(records),
                )
            )
    assert_same_rows(queries.accept_feed_files(spark, data_dir), expected)


def test_records_from_rejected_file_are_not_written(spark, tmp_path):
    lines = [
        ("good", HEADER),
        ("bad", HEADER),
        ("bad", "P1"),
        ("good", "P2"),
        ("bad", '"P3'),
    ]
    lines_df = feed(
        spark, "policy_lines", [(seq, *line) for seq, line in enumerate(lines)]
    )
    intake.accept_files(lines_df, intake.policy_records, str(tmp_path))
    assert collect_tuples(
        pq.read_table(tmp_path, columns=["file_name", "policy_id"])
    ) == [("good", "P2")]


def test_very_long_lines_are_not_truncated(spark):
    text = 'a"",' * 100_000
    lines = [(1, "f", HEADER + "," * 50_000), (2, "f", f'"{text}"' + "," * 50_000)]
    record = intake.policy_records(feed(spark, "policy_lines", lines)).first()
    assert record.policy_id == text.replace('""', '"')
    line = (1, "f", json.dumps({"channel": text}))
    assert (
        intake.review_records(feed(spark, "review_lines", [line])).first().channel
        == text
    )


def test_json_parsing_preserves_literals_without_size_or_depth_limits(spark):
    literals = [
        "20250301.0",
        "1e999",
        "12345678901234567890.1",
        "-0",
        "1" * 1001,
        "true",
        "[1.50]",
    ]
    cases = {f'{{"event_id": {literal}}}': literal for literal in literals}
    cases['{"event\\u005fid": 1.50}'] = "1.50"
    cases['{"event_id": "a", "x": %s}' % ("[" * 50_000 + "]" * 50_000)] = "a"
    cases['{"%s": 1, "event_id": "a"}' % ("k" * 60_000)] = "a"
    cases['{"event_id":"a"}],"values":[{"event_id":"b"},{"event_id":"b"}'] = None
    records_df = intake.review_records(
        feed(
            spark, "review_lines", [(seq, "f", line) for seq, line in enumerate(cases)]
        )
    )
    expected = [(seq, value is None, value) for seq, value in enumerate(cases.values())]
    assert_same_rows(records_df.select("seq", "malformed", "event_id"), expected)


def test_fuzzed_json_parsing_matches_strict_parser(spark):
    rng = random.Random(1)
    valid_json = (
        '{"event_id": "a\\n", "channel": [1, {"k": null}], "rating": 4, "x": "y"}'
    )

    def mutate_json():
        chars = list(valid_json)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(chars) + 1)
            inserted = rng.choices('"\\{}[],: \tq1', k=rng.randint(0, 2))
            chars[pos : pos + rng.randint(0, 3)] = inserted
        return "".join(chars)

    lines = [(seq, "f", mutate_json()) for seq in range(20_000)]
    expected = [
        (seq, "f", not (v := parse_json_record(t)), *(v or [None] * 5))
        for seq, _, t in lines
    ]
    assert_same_rows(
        intake.review_records(feed(spark, "review_lines", lines)), expected
    )
