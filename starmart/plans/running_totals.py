"""Stored aggregates that each load updates incrementally instead of recomputing."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import sum_measures
from starmart.sources.loads import PartitionedTable
from starmart.sources.scratch import materialize, scratch_scope


class RunningTotals:
    """Additive ``measures``, grouped by all other columns of ``schema``.

    The first measure is the group's record count. A group whose count falls to 0 is dropped.
    Totals are partitioned by ``month``, an integer SQL expression, and a load reads and rewrites
    only the partitions it affects. Old partition versions expire after ``retained_loads`` more
    loads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        measures: Sequence[str],
        month: str,
        retained_loads: int | None = None,
    ):
        self.measures = measures
        self._table = PartitionedTable(spark, folder, schema, month, retained_loads)

    def loads(self) -> list[int]:
        """Return the load numbers applied so far, in order."""
        return self._table.loads()

    @scratch_scope()
    def add(self, load_no: int, deltas: DataFrame) -> None:
        """Add signed subtotals to the totals. A load that has already been applied is skipped."""
        deltas = materialize(self._summed(deltas))
        months = self._table.partitions_of(deltas)
        totals = self._summed(self._table.read(months).unionByName(deltas))
        self._table.replace(
            load_no, totals.filter(F.col(self.measures[0]) != 0), months
        )

    @scratch_scope()
    def replace(self, load_no: int, subtotals: DataFrame) -> None:
        """Rebuild the totals from subtotals that cover all data up to and including this load."""
        totals = materialize(
            self._summed(subtotals).filter(F.col(self.measures[0]) != 0)
        )
        months = self._table.partitions_of(totals) | set(self._table.holders())
        self._table.replace(load_no, totals, months)

    def current(self, last_months: int | None = None) -> DataFrame:
        """Return the current totals, optionally for only the most recent non-empty months."""
        if last_months is None:
            return self._table.read()
        months_desc = sorted(self._table.holders(), reverse=True)
        non_empty_months = (
            month for month in months_desc if self._table.read([month]).inputFiles()
        )
        return self._table.read(list(islice(non_empty_months, last_months)))

    def _summed(self, subtotals: DataFrame) -> DataFrame:
        group_columns = [
            column for column in subtotals.columns if column not in self.measures
        ]
        return sum_measures(subtotals, group_columns, self.measures)
