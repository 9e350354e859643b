"""A silver review or policy table that is merged incrementally instead of being rebuilt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.loads import KeyedTable
from starmart.warehouse.silver import RecordRules


class LatestRecordTable:
    """The latest version (highest ``seq``) of every record ingested so far.

    An invalid latest version is kept as a tombstone, so a late-arriving older version can't restore
    the record and loads may arrive in any order. Each written row also stores the values it
    replaced, so a single write commits both the table and the load's change data.

    Company ids are validated on read. A record that arrives before its company therefore becomes
    visible as soon as the company is among the ``known`` ids.

    A load reads only the ``buckets`` that contain its ids; see :class:`KeyedTable`. If
    ``retained_loads`` is set, snapshots and changes older than that many loads expire.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: RecordRules,
        buckets: int = 16,
        retained_loads: int | None = None,
    ):
        self.rules = rules
        self._values = rules.fields[1:]
        value_type = (
            f"struct<company_id string, {rules.measure} double, "
            f"{rules.time} timestamp_ntz, {rules.category} string>"
        )
        schema = f"{rules.key} string, seq bigint, load_no int, after {value_type}, before {value_type}"
        self._table = KeyedTable(
            spark,
            folder,
            schema,
            rules.key,
            buckets=buckets,
            retained_loads=retained_loads,
        )

    def loads(self) -> list[int]:
        """Return the load numbers merged so far, in order."""
        return self._table.loads()

    def merge(self, load_no: int, feed: DataFrame) -> None:
        """Upsert raw feed rows. A load number that has already been merged is skipped."""
        if load_no in self.loads():
            return
        rules, key = self.rules, self.rules.key
        after = F.when(rules.has_sound_values(), F.struct(*self._values))
        incoming = rules.last_copies(feed).select(key, "seq", after.alias("after"))
        matched = self._table.look_up(feed.select(rules.standard_key().alias(key)))
        stored = matched.selectExpr(key, "seq AS stored_seq", "after AS before")
        upserts = (
            incoming.join(stored, key, "left")
            .filter("stored_seq IS NULL OR seq > stored_seq")
            .select(key, "seq", F.lit(load_no).alias("load_no"), "after", "before")
        )
        self._table.upsert(load_no, upserts, shuffled=True)

    def rows(self, known: DataFrame) -> DataFrame:
        """Return the valid records, each with the ``seq`` and ``load_no`` of its latest version."""
        latest = self._table.current().select(
            self.rules.key, "after.*", "seq", "load_no"
        )
        return self.rules.valid(latest, known).select(*latest.columns)

    def signed_changes(self, known: DataFrame, *loads: int) -> DataFrame:
        """Return the valid rows these loads added (``weight`` 1) and retracted (``weight`` -1)."""
        deltas = self._table.written_by(*loads).selectExpr(
            "load_no",
            self.rules.key,
            "stack(2, 1, after, -1, before) AS (weight, side)",
        )
        return self.rules.valid(
            deltas.select("load_no", self.rules.key, "weight", "side.*"), known
        )

    def changes(self, known: DataFrame, *loads: int) -> DataFrame:
        """Return these loads' changes to the valid records: ``insert``, ``update`` or ``delete``.

        Inserts and updates carry the values after the load; deletes carry the values before it.
        """
        values = F.struct(*self._values)
        action = (
            F.when(F.col("before").isNull(), "insert")
            .when(F.col("after").isNull(), "delete")
            .otherwise("update")
        )
        return (
            self.signed_changes(known, *loads)
            .groupBy("load_no", self.rules.key)
            .agg(
                F.max(F.when(F.col("weight") < 0, values)).alias("before"),
                F.max(F.when(F.col("weight") > 0, values)).alias("after"),
            )
            .filter(~F.col("before").eqNullSafe(F.col("after")))
            .withColumns({"action": action, "shown": F.coalesce("after", "before")})
            .select("load_no", self.rules.key, "action", "shown.*")
        )
