"""Strict number parsing, and rounding and totals that don't depend on row order."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName, to_column
from starmart.functions.text import extract_padded

_DECIMAL_NUMBER = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"

# Amounts are summed as exact decimal multiples of a unit. The unit is 1, except for amounts too
# large for cent precision, which use a nearby power of two. This makes sums order-independent
# and reversible, and limits a total to at most a thousand partial sums.
_UNIT = """CASE WHEN abs({0}) < 1e13 THEN 1D
  WHEN abs({0}) < double('Infinity') THEN pow(2, floor(log2(abs({0}))) - 1) ELSE {0} END"""
_UNITS = f"CAST(nanvl({{0}} / {_UNIT}, 1) AS DECIMAL(31, 18))"
_TOTAL = """aggregate(
  array_sort(filter({0}, part -> part.unit IS NOT NULL)), double(NULL),
  (total, part) -> coalesce(total, 0)
    + if(part.unit = 1, double(round(part.units, 2)), double(part.units) * part.unit))"""


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal number, with optional sign and exponent, as a finite double.

    Anything else returns null, including values a cast would accept: ``NaN``, ``Infinity``,
    ``4d``, hexadecimal floats and numbers that overflow.
    """
    value = extract_padded(text, _DECIMAL_NUMBER).try_cast("double")
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def round_scaled(value: ColumnOrName, digits: int = 2) -> Column:
    """Round a double by scaling its binary value rather than using its decimal representation.

    For example, 41 / 40 is stored just below 1.025 and rounds to 1.02.
    """
    scale = 10**digits
    return F.round(to_column(value) * scale) / scale


def split_money_units(amount_col: str) -> tuple[Column, Column]:
    """Split an amount into a ``unit`` to group by and a decimal number of ``units`` to sum."""
    return F.expr(_UNIT.format(amount_col)).alias("unit"), F.expr(
        _UNITS.format(amount_col)
    )


def total_money() -> Column:
    """Aggregate one row of summed ``units`` per ``unit`` into a total, rounded half up to cents."""
    return F.expr(_TOTAL.format("collect_list(struct(unit, units))"))


def register_money_functions(spark: SparkSession) -> None:
    """Register ``money_unit``, ``money_units`` and ``money_total`` as temporary SQL functions."""
    functions = {
        "money_unit(x DOUBLE) RETURNS DOUBLE": _UNIT,
        "money_units(x DOUBLE) RETURNS DECIMAL(31, 18)": _UNITS,
        "money_total(x ARRAY<STRUCT<unit: DOUBLE, units: DECIMAL(38, 18)>>) RETURNS DOUBLE": _TOTAL,
    }
    for signature, body in functions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body.format('x')}"
        )
