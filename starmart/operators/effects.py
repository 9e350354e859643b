"""Ridge regression on two crossed factors, such as the rated entity and the rating channel."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dimensions import build_lookup_dimension
from starmart.sources.scratch import materialize

MAX_SOLVED_LEVELS = 2_000_000
"""Maximum number of levels in the lower-cardinality factor; the other factor is unbounded."""

_TOLERANCE = 1e-11
_MAX_STEPS = 1000


def fit_crossed_effects(
    cells: DataFrame, factor: str, other_factor: str, penalty: float
) -> DataFrame:
    """Estimate the ``effect`` of each level of ``factor``, controlling for ``other_factor``.

    ``cells`` has one row per pair of levels, with the count (``weight``) and sum (``total``) of its
    centred observations. It is read repeatedly, so it should be materialized. The effects minimise
    the squared error plus ``penalty`` times the sum of all squared effects.

    Given one factor's effects, the other's have a closed form. The higher-cardinality factor is
    eliminated that way and stays distributed. The reduced system is solved by conjugate gradients:
    one Spark job per iteration, exchanging one coefficient per level of the smaller factor.
    """
    level_counts = cells.agg(
        *(F.count_distinct(name).alias(name) for name in (factor, other_factor))
    ).first()
    solved_factor, eliminated_factor = sorted(
        (other_factor, factor), key=lambda name: level_counts[name]
    )
    if level_counts[solved_factor] > MAX_SOLVED_LEVELS:
        raise ValueError(
            f"Both {factor} and {other_factor} have over {MAX_SOLVED_LEVELS} levels."
        )

    levels = build_lookup_dimension(cells, solved_factor, "level")
    system = _ReducedSystem(
        cells.join(levels, solved_factor),
        eliminated_factor,
        level_counts[solved_factor],
        penalty,
    )
    try:
        coefficients = _solve_conjugate_gradient(
            system.times, *system.right_side_and_diagonal()
        )
        fitted = system.with_coefficients(coefficients)
        if factor == solved_factor:
            effect = F.max("coefficient")
        else:
            residual_sum = F.sum(
                F.col("total") - F.col("weight") * F.col("coefficient")
            )
            effect = residual_sum / (F.sum("weight") + penalty)
        return materialize(fitted.groupBy(factor).agg(effect.alias("effect")))
    finally:
        system.cells.unpersist()


class _ReducedSystem:
    """The normal equations of the solved factor after the other has been eliminated."""

    def __init__(
        self, cells: DataFrame, eliminated_factor: str, size: int, penalty: float
    ):
        self.size = size
        self.penalty = penalty
        # Each window partition is bounded: it has at most one cell per level of the solved factor.
        self.siblings = Window.partitionBy(eliminated_factor)
        share = F.col("weight") / (F.sum("weight").over(self.siblings) + penalty)
        self.cells = cells.withColumn("share", share).persist()

    def right_side_and_diagonal(self) -> tuple[np.ndarray, np.ndarray]:
        diagonal_term = F.col("weight") * (1 - F.col("share"))
        rhs, diagonal = self._sums(self.cells, self._net(F.col("total")), diagonal_term)
        return rhs, diagonal + self.penalty

    def times(self, vector: np.ndarray) -> np.ndarray:
        weighted_coefficient = F.col("weight") * F.col("coefficient")
        (product,) = self._sums(
            self.with_coefficients(vector), self._net(weighted_coefficient)
        )
        return product + self.penalty * vector

    def with_coefficients(self, vector: np.ndarray) -> DataFrame:
        table = pa.table({"level": np.arange(1, self.size + 1), "coefficient": vector})
        return self.cells.join(
            F.broadcast(self.cells.sparkSession.createDataFrame(table)), "level"
        )

    def _net(self, value: Column) -> Column:
        """Return the residual of a cell's value after partialling out the eliminated factor."""
        return value - F.col("share") * F.sum(value).over(self.siblings)

    def _sums(self, cells: DataFrame, *exprs: Column) -> list[np.ndarray]:
        named_exprs = {f"amount_{i}": expr for i, expr in enumerate(exprs)}
        sums = (
            cells.withColumns(named_exprs)
            .groupBy("level")
            .agg(*(F.sum(c).alias(c) for c in named_exprs))
        )
        table = sums.toArrow().sort_by("level")
        return [table[name].to_numpy() for name in named_exprs]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients with a Jacobi preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned_residual = residual / diagonal
    for _ in range(_MAX_STEPS):
        if np.abs(preconditioned_residual).max(initial=0) < _TOLERANCE:
            return solution
        product = matvec(direction)
        rho = residual @ preconditioned_residual
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = residual / diagonal
        direction = (
            preconditioned_residual
            + (residual @ preconditioned_residual) / rho * direction
        )
    raise RuntimeError(f"The effects did not settle in {_MAX_STEPS} steps.")
