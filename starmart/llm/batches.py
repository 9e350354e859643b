"""Utilities for applying NumPy functions to a DataFrame in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.tables import columns_except
from starmart.session import with_settings
from starmart.workers import ship_package

Columns = Sequence[Sequence]
"""One list or array per column of a declared schema."""

Group = dict[str, np.ndarray]
"""The rows of one group, as a mapping from column name to array."""

# Intermediate arrays are tens of times larger than the input text.
_SLICE_BYTES = 1_500_000
_OUTPUTS_PER_BATCH = 200
_BATCH_BYTES = 1_000_000


def limit_batch_size(docs: DataFrame) -> DataFrame:
    """Limit Arrow batches to about 1 MB for jobs built on the returned DataFrame.

    By default a batch of texts takes tens of megabytes, and both the executor and its Python
    worker hold several copies. Batches are processed in much smaller slices anyway.
    """
    return with_settings(
        docs, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Yield ``(row_slice, texts)`` for consecutive chunks of about ``_SLICE_BYTES`` bytes.

    Nulls become empty strings, and a text is never split across chunks.
    """
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    slice_ids = (
        lengths_to_offsets(pc.binary_length(encoded).to_numpy())[:-1] // _SLICE_BYTES
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(encoded)]
    ):
        row_slice = slice(start, stop)
        yield row_slice, [
            text.decode(errors="replace") for text in encoded[row_slice].to_pylist()
        ]


def add_computed_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` yields for consecutive rows of a batch.

    Only ``input_col`` is serialised to Python. Existing columns with the same names are replaced.
    """
    ship_package(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    @F.arrow_udf(struct_type)
    def compute_udf(values: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(columns, arrow_schema).to_struct_array()
            for columns in compute(values)
        ]
        _release_memory()
        return pa.concat_arrays(chunks)

    # Wrapping the UDF in a generator stops Spark from re-evaluating it for a filter on its output.
    return df.select(
        *columns_except(df, struct_type.names),
        F.inline(F.array(compute_udf(input_col))),
    )


def annotate_texts(
    docs: DataFrame,
    compute: Callable[[list[str]], Columns],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply :func:`add_computed_columns` with a function that takes a list of texts."""
    return add_computed_columns(
        docs,
        text_col,
        lambda texts: (compute(chunk) for _, chunk in iter_text_slices(texts)),
        schema,
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields columns instead of record batches."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        )
        _release_memory()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[Group], Columns | None],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` per group like ``applyInArrow``, with many small groups per Arrow batch.

    The caller must ensure that group sizes are bounded and keys are not null.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for result in filter(None, map(compute, _iter_sorted_groups(batches, keys))):
            buffer.append(result)
            if len(buffer) == _OUTPUTS_PER_BATCH:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer = []
        if buffer:
            yield [np.concatenate(column) for column in zip(*buffer)]

    return map_batches(partition_and_sort(df, keys), process_groups, schema)


def partition_and_sort(
    df: DataFrame, keys: Sequence[str], *sort_cols: str
) -> DataFrame:
    """Repartition by ``keys`` and sort each partition by ``keys``, then ``sort_cols``."""
    # An explicit count stops AQE from coalescing partitions that are small but costly to compute.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys, *sort_cols)


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Group]:
    partial_group: Group = {}
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if partial_group:
            columns = {
                name: np.concatenate([partial_group[name], columns[name]])
                for name in columns
            }
        key_changed = np.logical_or.reduce(
            [columns[key][1:] != columns[key][:-1] for key in keys]
        )
        group_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        for start, stop in pairwise(group_starts):
            yield {name: column[start:stop] for name, column in columns.items()}
        partial_group = {
            name: column[group_starts[-1] :] for name, column in columns.items()
        }
    if partial_group:
        yield partial_group


def _release_memory() -> None:
    """Return unused memory to the OS so a reused worker does not stay at its peak footprint."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which NumPy and Python also use.
    pa.system_memory_pool().release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
