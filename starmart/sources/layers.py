"""Warehouse layers: folders of related tables that are published together atomically."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from starmart.sources import filesystem


class IncompleteLayerError(RuntimeError):
    """Raised when a layer has no published build."""


class Layer:
    """A set of tables stored under ``root/name`` and published with a blue/green swap.

    Spark can't replace several tables atomically, so a layer has two slots, ``a`` and ``b``.
    Readers use the active slot while the next build overwrites the other. Writing an empty marker
    file to ``_published``, named with the next build number, swaps the slots. A failed build thus
    leaves the last successful one readable, readers never see old facts with rekeyed dimensions,
    and at most two builds are stored. Concurrent writers are not supported.

    An instance is pinned to the build that was current when it was first used.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.folder = f"{root}/{name}"

    def readable_path(self, table_name: str) -> str:
        """Return a table's path in the current build. Raise if the build or table is missing."""
        if not self._build:
            raise IncompleteLayerError(
                f"No {self.name} layer at {self.folder}; run that stage."
            )
        path = f"{self._side(self._build)}/{table_name}"
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"{path} is missing; rerun the {self.name} stage.")
        return path

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the output folder for a new build, and publish it if the block succeeds."""
        yield self._side(self._build + 1)
        filesystem.write_text(
            self.spark, f"{self.folder}/_published/{self._build + 1:09d}", ""
        )
        self._build += 1

    @cached_property
    def _build(self) -> int:
        markers = filesystem.glob_paths(self.spark, self.folder, "_published/[0-9]*")
        return int(markers[-1].rpartition("/")[2]) if markers else 0

    def _side(self, build_number: int) -> str:
        return f"{self.folder}/{'a' if build_number % 2 else 'b'}"
