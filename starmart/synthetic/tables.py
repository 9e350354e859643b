"""Generate synthetic tables from column specifications."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import to_column
from starmart.functions.draws import Draws
from starmart.functions.text import format_id

ColumnSpec = Callable[[Draws], Column]
"""Builds a column from an independent random stream keyed by row number."""


def generate_table(
    spark: SparkSession, num_rows: int, columns: Mapping[str, ColumnSpec], seed: int
) -> DataFrame:
    """Generate ``num_rows`` rows, deterministic for a given seed regardless of partitioning."""
    draws = Draws(seed, "id")
    expressions = (spec(draws.fork(name)).alias(name) for name, spec in columns.items())
    return spark.range(1, num_rows + 1).select(*expressions)


def row_number() -> ColumnSpec:
    """Return a spec for the 1-based row number."""
    return lambda draws: to_column(draws.key)


def sequential_id(prefix: str, width: int) -> ColumnSpec:
    """Return a spec for ids made of ``prefix`` and the zero-padded row number."""
    return lambda draws: format_id(prefix, draws.key, width)


def weighted_choice(weights: Mapping[object, float]) -> ColumnSpec:
    """Return a spec that samples a key with probability proportional to its weight."""
    return lambda draws: draws.category(weights)


def random_phrase(*word_lists: Sequence[str]) -> ColumnSpec:
    """Return a spec that samples one word uniformly from each list and joins them with spaces."""

    def build_phrase(draws: Draws) -> Column:
        words = (
            draws.fork(f"word {n}").category(dict.fromkeys(choices, 1))
            for n, choices in enumerate(word_lists)
        )
        return F.concat_ws(" ", *words)

    return build_phrase


def uniform_date(start_date: date, end_date: date) -> ColumnSpec:
    """Return a spec that samples dates uniformly from ``start_date`` to ``end_date``, inclusive."""
    return lambda draws: draws.day(start_date, end_date)


def gamma_amount(shape: float, scale: float) -> ColumnSpec:
    """Return a spec for right-skewed (gamma) amounts, rounded to cents with a minimum of 0.01."""
    return lambda draws: F.greatest(F.round(draws.gamma(shape, scale), 2), F.lit(0.01))
