"""Point-in-time joins and comparisons over history tables with validity ranges.

A history has a key, ``valid_from`` and ``valid_to``. Both bounds are inclusive, and a null
``valid_to`` is open-ended. Rows with a null key or start, or that end before they start, are ignored.

Every window here runs over at most one row per key and day, so its size is bounded by the number
of days regardless of how many input rows a key has.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import ColumnOrName
from starmart.operators.skew import fits_broadcast, join_skewed
from starmart.sources.scratch import materialize

# Maximum number of versions an event is compared with, and therefore the bucket width in days.
_BUCKET_DAYS = 32

# Broadcasting a key and two dates for this many keys takes tens of megabytes.
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class AsOfIndex:
    """A history indexed for point-in-time joins. Build it with :meth:`of`.

    Joining on the key alone compares each event with every version of its entity. Long histories
    are therefore split into time buckets (``_period``), which become part of the join key and also
    spread an entity's events across partitions. Short histories use a single bucket.
    """

    pieces: DataFrame
    key: str
    max_keys: int | None

    @classmethod
    def of(
        cls, history: DataFrame, key: str, max_keys: int | None = None
    ) -> "AsOfIndex":
        """Index non-overlapping ranges. Call :func:`resolve_overlaps` first if they may overlap.

        ``max_keys`` is an optional guaranteed upper bound on the number of entities. It allows
        the keys with long histories to be broadcast without Spark first measuring their size.
        """
        key_window = Window.partitionBy(key)
        has_long_history = F.count("*").over(key_window) > _BUCKET_DAYS
        versions = _filter_valid_ranges(history, key).withColumns(
            {
                "_first": F.when(has_long_history, F.min("valid_to").over(key_window)),
                "_last": F.when(has_long_history, F.max("valid_from").over(key_window)),
            }
        )
        buckets = F.sequence(
            _period("valid_from"), _period(F.coalesce("valid_to", "_last"))
        )
        return cls(versions.withColumn("_period", F.explode(buckets)), key, max_keys)

    def stored(self) -> "AsOfIndex":
        """Return a materialized copy of the index for reuse across joins."""
        return replace(self, pieces=materialize(self.pieces))

    def fingerprint(self) -> str:
        """Return a short hash of the history's contents, independent of row order."""
        digest = self.pieces.agg(
            F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
        ).first()[0]
        return f"{(digest or 0) % 2**64:016x}"

    def open_versions(self) -> DataFrame:
        """Return the open-ended versions, at most one per entity."""
        return self.pieces.filter("valid_to IS NULL").drop("_first", "_last", "_period")

    def attach(
        self,
        events: DataFrame,
        date_col: str,
        *columns: str,
        salt_by: str | None = None,
    ) -> DataFrame:
        """Add ``columns`` from the version valid on each event's date, dropping unmatched events.

        Spark broadcasts the history if it is small enough. Otherwise both sides are shuffled on key
        and bucket, and skew is left to adaptive query execution. If the events are materialized,
        pass their ID column as ``salt_by`` to salt hot keys up front; see :func:`join_skewed`.
        """
        key = self.key
        key_bounds = self.pieces.filter("valid_from = _last").select(
            key, "_first", "_last"
        )
        if self.max_keys is not None and self.max_keys <= _MAX_BROADCAST_KEYS:
            key_bounds = F.broadcast(key_bounds)
        validity_cols = (
            F.col("valid_from").alias("_from"),
            F.col("valid_to").alias("_to"),
        )
        versions = self.pieces.select(key, "_period", *validity_cols, *columns)
        bucketed = events.join(key_bounds, key, "left").withColumn(
            "_period", _period(date_col)
        )
        join_keys = [key, "_period"]
        joined = (
            join_skewed(bucketed, versions, join_keys, salt_by)
            if salt_by
            else bucketed.join(versions, join_keys)
        )
        in_range = F.col(date_col).between(F.col("_from"), F.coalesce("_to", date_col))
        return joined.filter(in_range).select(*events.columns, *columns)

    def attach_records(
        self, records: DataFrame, id_col: str, date_col: str, *columns: str
    ) -> DataFrame:
        """Apply :meth:`attach` to unmaterialized individual records with arbitrary key skew.

        The history is materialized to determine its size. The records are materialized only if
        the history is too large to broadcast, so that their hot keys can be detected and salted.
        """
        index = self.stored()
        if not fits_broadcast(index.pieces):
            records = materialize(records)
        return index.attach(records, date_col, *columns, salt_by=id_col)


def resolve_overlaps(
    history: DataFrame, key: str, priority_cols: Sequence[str]
) -> DataFrame:
    """Split overlapping ranges into disjoint ones, keeping the highest-priority row for each.

    Returns ``key``, ``valid_from``, ``valid_to`` and ``winner``, a struct of the selected row's
    ``priority_cols``. Gaps in the history are preserved.

    Range boundaries divide each key's timeline into segments. To avoid joining every range with
    every segment, ranges are first split into fixed-size blocks of segments and deduplicated by
    priority. Only the top row for each span within a block is exploded into individual segments.
    """
    distinct_ranges = materialize(
        _filter_valid_ranges(history, key)
        .groupBy(
            key,
            F.col("valid_from").alias("start"),
            F.date_add("valid_to", 1).alias("stop"),
        )
        .agg(F.max(F.struct(*priority_cols)).alias("winner"))
    )
    window = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_last())
    segments = materialize(
        distinct_ranges.select(
            key, F.explode(F.array("start", "stop")).alias("valid_from")
        )
        .distinct()
        .withColumns(
            {
                "segment": F.row_number().over(window),
                "valid_to": F.date_sub(F.lead("valid_from").over(window), 1),
            }
        )
    )

    def map_to_segment(ranges: DataFrame, bound_col: str) -> DataFrame:
        lookup = segments.select(F.col(key).alias("_key"), "valid_from", "segment")
        join_condition = (F.col(key) == F.col("_key")) & F.col(bound_col).eqNullSafe(
            F.col("valid_from")
        )
        joined = ranges.join(lookup, join_condition).drop(
            "_key", "valid_from", bound_col
        )
        return joined.withColumnRenamed("segment", bound_col)

    blocks = F.expr(
        f"sequence(start div {_BUCKET_DAYS}, (stop - 1) div {_BUCKET_DAYS})"
    )
    return (
        map_to_segment(map_to_segment(distinct_ranges, "start"), "stop")
        .withColumn("block", F.explode(blocks))
        .groupBy(
            key,
            F.greatest("start", F.col("block") * _BUCKET_DAYS).alias("start"),
            F.least("stop", (F.col("block") + 1) * _BUCKET_DAYS).alias("stop"),
        )
        .agg(F.max("winner").alias("winner"))
        .withColumn("segment", F.explode(F.sequence("start", F.col("stop") - 1)))
        .groupBy(key, "segment")
        .agg(F.max("winner").alias("winner"))
        .join(segments, [key, "segment"])
        .select(key, "valid_from", "valid_to", "winner")
    )


def diff_histories(
    old_history: DataFrame,
    new_history: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the ranges where two gap-free histories both cover an entity but their values differ.

    Returns ``key``, ``valid_from``, ``valid_to`` and the structs ``old`` and ``new``.
    """

    def select_states(history: DataFrame, alias: str) -> DataFrame:
        return _filter_valid_ranges(history, key).select(
            key, "valid_from", F.struct(*tracked_cols).alias(alias)
        )

    window = Window.partitionBy(key).orderBy("valid_from")
    return (
        select_states(old_history, "old")
        .join(select_states(new_history, "new"), [key, "valid_from"], "full")
        .select(
            key,
            "valid_from",
            F.date_sub(F.lead("valid_from").over(window), 1).alias("valid_to"),
            F.last("old", ignorenulls=True).over(window).alias("old"),
            F.last("new", ignorenulls=True).over(window).alias("new"),
        )
        .filter(F.col("old") != F.col("new"))
    )


def _filter_valid_ranges(history: DataFrame, key: str) -> DataFrame:
    is_valid_range = F.col("valid_from") <= F.coalesce("valid_to", "valid_from")
    return history.filter(F.col(key).isNotNull() & is_valid_range)


def _period(date_col: ColumnOrName) -> Column:
    """Return a date's time bucket, clamping dates before the first or after the last change."""
    clamped = F.least(F.greatest(date_col, "_first"), "_last")
    return F.when(F.col("_last").isNull(), 0).otherwise(
        F.floor(F.unix_date(clamped) / _BUCKET_DAYS)
    )
