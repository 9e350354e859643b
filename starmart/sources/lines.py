"""Line-by-line parsing of input files that flags malformed lines instead of failing.

The input has one row per line: ``seq`` (unique; orders a file's lines), ``file_name`` and
``line_text``. The output has one row per record: ``seq``, ``file_name``, ``malformed`` and the
declared fields as strings, all null if the line is malformed. Blank lines are skipped.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import is_blank, matches_fully
from starmart.operators.skew import join_skewed
from starmart.sources.scratch import materialize
from starmart.sources.strict_json import parse_json_object
from starmart.workers import ship_package

# Placeholders that CSV exporters write for null values.
CSV_NULL_WORDS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_lines(
    lines: DataFrame, fields: Sequence[str], numeric: Sequence[str] = ()
) -> DataFrame:
    """Parse JSON Lines, requiring exactly one strictly valid JSON object per line.

    Missing keys are null and extra keys are ignored. Non-string values keep their source text,
    minus whitespace, except that numbers in ``numeric`` fields may be reformatted.

    ``from_json`` ignores trailing content after an object, so each line is wrapped in an array
    between two sentinel objects that contain its hash. ``from_json`` also reformats numbers and
    has its own parser limits, so lines that it rejects or that may contain non-string values fall
    back to a lossless Python parser. All other lines are parsed entirely in the JVM.
    """
    record_schema = ", ".join(f"`{field}` string" for field in fields)
    envelope_schema = f"values array<struct<{record_schema}>>, broken string"
    line_hash = F.xxhash64("line_text").cast("string")
    sentinel = F.concat(F.lit(f'{{"{fields[0]}":"'), line_hash, F.lit('"}'))
    elements = F.concat_ws(",", sentinel, "line_text", sentinel)
    envelope = F.concat(F.lit('{"values":['), elements, F.lit("]}"))
    leading, record, trailing = (F.get("json.values", index) for index in range(3))
    sentinels_match = (leading[fields[0]] == line_hash) & (
        trailing[fields[0]] == line_hash
    )

    value_starts = {
        field: r"[\[{]" if field in numeric else r"[\[{0-9-]" for field in fields
    }
    patterns = [
        rf'"{re.escape(field)}"\s*:\s*{start}' for field, start in value_starts.items()
    ]
    # An escaped ASCII character in a key would bypass these patterns.
    needs_fallback = F.col("line_text").rlike("|".join([*patterns, r"\\u00[2-7]"]))
    is_parsed = (
        F.isnull("json.broken") & record.isNotNull() & sentinels_match & ~needs_fallback
    )

    json_df = _drop_blank_lines(lines).withColumn(
        "json", F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    first_pass_df = materialize(
        json_df.withColumn("record", F.when(is_parsed, record)).select(
            "seq",
            "file_name",
            "record",
            F.expr("if(record IS NULL, line_text, NULL) AS line_text"),
        )
    )
    parsed_df = first_pass_df.filter("line_text IS NULL")
    return parsed_df.selectExpr(
        "seq", "file_name", "false AS malformed", "record.*"
    ).unionByName(
        _parse_json_strictly(
            first_pass_df.filter("line_text IS NOT NULL"), fields, record_schema
        )
    )


def parse_csv_lines(
    lines: DataFrame, fields: Sequence[str], null_words: Sequence[str] = CSV_NULL_WORDS
) -> DataFrame:
    """Parse CSV lines, resolving ``fields`` by name against each file's header.

    A line is malformed if it or its header has invalid quoting, if it has more fields than the
    header, or if the header lacks a declared field. Missing trailing fields are null.
    """
    headers_df = materialize(_parse_csv_headers(lines, fields))
    data_lines_df = (
        join_skewed(_drop_blank_lines(lines), headers_df, ["file_name"], "seq")
        .filter(F.col("seq") > F.col("header_seq"))
        .withColumn("cells", _split_csv_line(F.col("line_text")))
    )
    is_valid = F.col("header_sound") & (F.array_size("cells") <= F.col("header_width"))

    def get_value(field_index: int) -> Column:
        text = _unquote(F.get("cells", F.get("places", field_index)))
        return F.when(~text.isin(*null_words), text)

    return _records(
        data_lines_df, is_valid, {field: get_value(i) for i, field in enumerate(fields)}
    )


def validate_files(lines: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return one validation result per file, rejecting files with any malformed record.

    ``first_bad_line`` is computed by counting lines up to the first malformed one, which avoids
    sorting or numbering a large file in a single task.
    """
    file_stats_df = materialize(
        records_df.groupBy("file_name").agg(
            F.count("*").alias("records"),
            F.count_if("malformed").alias("malformed"),
            F.min(F.when(F.col("malformed"), F.col("seq"))).alias("first_bad_seq"),
        )
    )
    first_bad_line = F.count_if(F.col("seq") <= F.col("first_bad_seq"))
    return (
        join_skewed(lines, file_stats_df, ["file_name"], "seq", "left")
        .groupBy("file_name")
        .agg(
            F.coalesce(F.max("records"), F.lit(0)).alias("record_count"),
            F.coalesce(F.max("malformed"), F.lit(0)).alias("malformed_count"),
            F.nullifzero(first_bad_line).alias("first_bad_line"),
        )
        .withColumn("accepted", F.col("malformed_count") == 0)
    )


def parse_valid_files(
    lines: DataFrame, parser: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return records from files with no malformed lines, and validation results for all files."""
    records_df = materialize(parser(lines))
    validation_df = materialize(validate_files(lines, records_df))
    rejected_files_df = validation_df.filter(~F.col("accepted")).select("file_name")
    accepted_df = join_skewed(
        records_df, rejected_files_df, ["file_name"], "seq", "left_anti"
    )
    return accepted_df.drop("malformed"), validation_df


def _parse_json_strictly(
    lines: DataFrame, fields: Sequence[str], record_schema: str
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                text.decode(errors="replace") for text in batch["line_text"].to_pylist()
            )
            records = [parse_json_object(text) for text in texts]
            result = batch.select(["seq", "file_name"])
            malformed = pa.array([record is None for record in records], pa.bool_())
            result = result.append_column("malformed", malformed)
            for field in fields:
                values = [(record or {}).get(field) for record in records]
                result = result.append_column(field, pa.array(values, pa.string()))
            yield result

    ship_package(lines.sparkSession)
    raw_df = lines.select("seq", "file_name", F.col("line_text").cast("binary"))
    return raw_df.mapInArrow(
        parse_batches,
        f"seq bigint, file_name string, malformed boolean, {record_schema}",
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank("line_text"))


def _records(
    parsed_df: DataFrame, is_valid: Column, columns: dict[str, Column]
) -> DataFrame:
    return parsed_df.withColumn("malformed", ~is_valid.eqNullSafe(True)).select(
        "seq",
        "file_name",
        "malformed",
        *(
            F.when(~F.col("malformed"), column).alias(name)
            for name, column in columns.items()
        ),
    )


def _parse_csv_headers(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each file's header position, column count, declared field indices and validity."""
    first_line = F.regexp_replace(F.min_by("line_text", "seq"), r"\A\ufeff", "")
    headers_df = (
        _drop_blank_lines(lines)
        .groupBy("file_name")
        .agg(F.min("seq").alias("header_seq"), first_line.alias("header"))
        .withColumn("names", F.transform(_split_csv_line(F.col("header")), _unquote))
    )
    indices = F.array(
        *(F.array_position("names", field).cast("int") - 1 for field in fields)
    )
    return headers_df.select(
        "file_name",
        "header_seq",
        F.array_size("names").alias("header_width"),
        indices.alias("places"),
        (F.array_min(indices) >= 0).alias("header_sound"),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is invalid."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"))
    return F.when(matches_fully(line, f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"), cells)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
