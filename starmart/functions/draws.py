"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` depends on the partitioning, so a task retry or a cluster resize changes its values.
Hashing the key gives each row the same value regardless of partitioning or recomputation.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName

# The acceptance rate is over 95%, so the probability of rejecting every attempt is below 1e-7.
_GAMMA_ATTEMPTS = 6


@dataclass(frozen=True)
class Draws:
    """A random stream over the rows of a table. Streams with different names are independent."""

    seed: int
    key: ColumnOrName
    stream: str = ""

    def fork(self, name: str) -> "Draws":
        """Derive an independent stream over the same rows."""
        return replace(self, stream=f"{self.stream}/{name}")

    def bits(self) -> Column:
        """Return 64 random bits. Distinct ``bigint`` keys never collide: the hash is one-to-one."""
        return F.xxhash64(F.lit(f"{self.seed}{self.stream}"), self.key)

    def uniform(self) -> Column:
        """Sample a double uniformly from the open interval (0, 1)."""
        return (F.shiftrightunsigned(self.bits(), 12) + 0.5) / 2.0**52

    def integer(self, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(), F.lit(high - low + 1)) + low

    def day(self, start: date, end: date) -> Column:
        """Sample a date between ``start`` and ``end``, inclusive."""
        return F.date_add(F.lit(start), self.integer(0, (end - start).days).cast("int"))

    def category(self, weights: Mapping[object, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        draw = self.uniform() * sum(weights.values())
        *buckets, (last, _) = zip(weights, accumulate(weights.values()))
        return F.coalesce(
            *(F.when(draw < bound, value) for value, bound in buckets), F.lit(last)
        )

    def normal(self) -> Column:
        """Sample a standard normal value using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.fork("radius").uniform()))
        return radius * F.cos(2 * math.pi * self.fork("angle").uniform())

    def gamma(self, shape: float, scale: float) -> Column:
        """Sample a gamma variate using the rejection method of Marsaglia and Tsang (2000)."""
        if shape < 1:
            return self.gamma(shape + 1, scale) * self.fork("boost").uniform() ** (
                1 / shape
            )
        shifted_shape = shape - 1 / 3

        def try_sample(draws: Draws) -> Column:
            normal = draws.normal()
            proposal = (1 + normal / math.sqrt(9 * shifted_shape)) ** 3
            log_accept_prob = normal * normal / 2 + shifted_shape * (
                1 - proposal + F.log(proposal)
            )
            return F.when(F.log(draws.uniform()) < log_accept_prob, proposal)

        attempts = (
            try_sample(self.fork(f"attempt {n}")) for n in range(_GAMMA_ATTEMPTS)
        )
        return F.coalesce(*attempts, F.lit(1.0)) * (shifted_shape * scale)
