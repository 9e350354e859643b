"""Inject an exact number of faults into any table with a unique ``bigint`` column ``seq``."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.draws import Draws
from starmart.operators.dimensions import build_lookup_dimension
from starmart.operators.numbering import number_rows
from starmart.operators.relational import union_labelled
from starmart.operators.sampling import exact_sample_condition, sample_exact

ORPHAN_PREFIX = "ORPH_"

# Minimum and maximum days between a company's original record and its generated change.
CHANGE_DELAY_DAYS = (45, 419)


class CellFault(NamedTuple):
    """Overwrite ``column`` with ``value`` in ``percent`` of the rows."""

    label: str
    column: str
    value: str | None
    percent: float


def percent_of(rows: int, percent: float) -> int:
    """Return ``percent`` percent of ``rows``, rounded down without floating-point error."""
    return rows * Fraction(str(percent)) // 100


def inject_duplicates(
    df: DataFrame, count: int, seed: int, flag: str = "is_copy"
) -> DataFrame:
    """Append duplicates of ``count`` distinct rows, with ``seq`` values after all originals.

    Adds ``source_seq`` (the original row's ``seq``) and a boolean ``flag`` column marking duplicates.
    """
    originals = df.withColumn("source_seq", F.col("seq"))
    sampled = sample_exact(originals, count, Draws(seed, "seq").fork(flag))
    max_seq = df.agg(F.max("seq")).scalar()
    duplicates = number_rows(sampled.drop("seq"), ["source_seq"], "seq")
    duplicates = duplicates.withColumn("seq", F.col("seq") + max_seq)
    combined = union_labelled(flag, {False: originals, True: duplicates})
    return combined.select("source_seq", flag, *df.columns)


def inject_orphans(
    df: DataFrame, key: str, foreign_key: str, missing_id: str, count: int, seed: int
) -> DataFrame:
    """Append ``count`` copied rows with ``key`` prefixed and ``foreign_key`` set to ``missing_id``."""
    orphan_values = {
        key: F.concat(F.lit(ORPHAN_PREFIX), F.coalesce(key, F.lit("None"))),
        foreign_key: F.lit(missing_id),
    }
    return inject_duplicates(df, count, seed, flag="is_orphan").withColumns(
        {
            column: F.when(F.col("is_orphan"), value).otherwise(F.col(column))
            for column, value in orphan_values.items()
        }
    )


def corrupt_cells(
    df: DataFrame, faults: Sequence[CellFault], seed: int, rows: int | None = None
) -> DataFrame:
    """Apply each fault to an independent random sample; later faults overwrite earlier ones.

    Percentages are relative to ``rows``, which defaults to the input row count. Adds a ``rules``
    column concatenating the labels of the faults applied. The result is a projection of ``df``.
    """
    rows = df.count() if rows is None else rows
    corrupted, labels = df, []
    for fault in faults:
        draws = Draws(seed, "seq").fork(f"fault {fault.label}")
        is_sampled = exact_sample_condition(df, percent_of(rows, fault.percent), draws)
        new_value = F.when(is_sampled, F.lit(fault.value)).otherwise(
            F.col(fault.column)
        )
        corrupted = corrupted.withColumn(fault.column, new_value)
        labels.append(F.when(is_sampled, fault.label))
    return corrupted.withColumn("rules", F.concat_ws("", *labels))


def derive_changes(
    companies: DataFrame, count: int, max_date: date, seed: int
) -> DataFrame:
    """Generate change records for ``count`` companies. The input must have one row per company.

    In id order, sampled companies are alternately assigned the next city or the next industry.
    Change timestamps are capped at the start of ``max_date``.
    """
    draws = Draws(seed, "seq").fork("change")
    sampled = number_rows(
        sample_exact(companies, count, draws), ["company_id"], "_turn"
    )
    for parity, attribute in enumerate(("industry", "city")):
        new_value = F.when(F.col("_turn") % 2 == parity, F.col("_next")).otherwise(
            F.col(attribute)
        )
        sampled = sampled.join(
            _build_next_value_lookup(companies, attribute), attribute
        )
        sampled = sampled.withColumn(attribute, new_value).drop("_next")
    delay = F.make_dt_interval(
        draws.fork("delay").integer(*CHANGE_DELAY_DAYS).cast("int")
    )
    changed_at = F.least(
        F.col("created_at") + delay, F.lit(max_date).cast("timestamp_ntz")
    )
    return sampled.withColumn("created_at", changed_at).select(*companies.columns)


def _build_next_value_lookup(df: DataFrame, column: str) -> DataFrame:
    """Map each distinct value to the ``_next`` one in sort order, wrapping around at the end."""
    values = build_lookup_dimension(df, column, "_rank")
    next_values = values.select(
        (F.pmod(F.col("_rank") - 2, F.lit(max(values.count(), 1))) + 1).alias("_rank"),
        F.col(column).alias("_next"),
    )
    return values.join(next_values, "_rank").drop("_rank")
