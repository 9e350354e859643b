"""A full star schema that is merged incrementally and keeps its surrogate keys stable."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.dates import EARLIEST_DAY, date_key, to_day
from starmart.operators.dimensions import build_calendar_dimension, day_range
from starmart.operators.intervals import AsOfIndex, diff_histories
from starmart.operators.membership import rows_with_keys, rows_without_keys
from starmart.operators.numbering import number_rows
from starmart.operators.skew import join_skewed
from starmart.plans.company_dimension import CompanyDimension
from starmart.plans.gold import enforce_quality_gate
from starmart.plans.record_table import LatestRecordTable
from starmart.session import run_concurrently
from starmart.sources.loads import LoadLog, PartitionedTable
from starmart.sources.scratch import materialize, scratch_scope
from starmart.sources.tables import Feeds
from starmart.warehouse import gold
from starmart.warehouse.gold import FACT_MONTH, FACT_SCHEMAS, GOLD, Tables
from starmart.warehouse.silver import get_known_company_ids
from starmart.warehouse.star_facts import FACT_SPECS, FactSpec

_DIMENSION_SCHEMAS = {
    GOLD.date: (
        "date_key int, date date, year smallint, month tinyint, day tinyint, week smallint, "
        "weekday_name string"
    ),
    GOLD.company: (
        "company_key bigint, company_id string, name string, city string, industry string, "
        "valid_from date, valid_to date, is_current boolean"
    ),
    GOLD.channel: "channel_key bigint, channel_name string",
    GOLD.status: "status_key bigint, status string",
}

_DATE_FROM_KEY_SQL = (
    "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
)


class IncrementalStarSchema:
    """The six gold tables, matching a full rebuild after each load except for surrogate key values.

    A load affects the records it changes and those whose date now maps to a different company
    version. Their facts are recomputed and compared with the stored ones, and only month partitions
    that differ are rewritten. Existing rows keep their surrogate keys, and keys are never reused.
    Readers see a load only after it has passed the quality gate.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._companies = CompanyDimension(spark, f"{folder}/state/companies")
        self._records = {
            kind.table: LatestRecordTable(spark, f"{folder}/state/{name}", kind.rules)
            for name, kind in FACT_SPECS.items()
        }
        self._facts = {
            name: PartitionedTable(spark, f"{folder}/{name}", schema, FACT_MONTH)
            for name, schema in FACT_SCHEMAS.items()
        }
        self._dimensions = {
            name: LoadLog(spark, f"{folder}/{name}", schema)
            for name, schema in _DIMENSION_SCHEMAS.items()
        }
        # Stores the quality gate results; its note holds each surrogate key's high-water mark.
        self._published = LoadLog(spark, f"{folder}/published", "table_name string")

    @scratch_scope()
    def merge(self, load_no: int, feeds: Feeds) -> None:
        """Merge a load. Published loads are skipped; an interrupted load must be retried first."""
        published_loads = self._published.loads()
        if load_no in published_loads:
            return
        if incomplete_loads := set(self._companies.loads()) - {
            *published_loads,
            load_no,
        }:
            raise RuntimeError(
                f"Load {min(incomplete_loads)} was stopped midway; repeat it first."
            )
        max_keys = self._published.note(published_loads[-1]) if published_loads else {}

        self._companies.merge(load_no, feeds["company_feed"])
        versions = materialize(self._companies.rows())
        companies = gold.build_company_key_index(versions).stored()
        rekeyed = (
            self._rekeyed_days(load_no, versions, published_loads[-1])
            if published_loads
            else None
        )
        merge_tasks = {
            name: partial(
                self._merge_fact, load_no, feeds, companies, rekeyed, max_keys, kind
            )
            for name, kind in FACT_SPECS.items()
        }
        key_ranges = run_concurrently(self.spark, merge_tasks)

        date_bounds = F.explode(F.array("first_date_key", "last_date_key")).alias(
            "date_key"
        )
        days = (
            df.select(date_bounds).selectExpr(_DATE_FROM_KEY_SQL)
            for df in key_ranges.values()
        )
        first_day, last_day = day_range(*days)
        calendar = build_calendar_dimension(self.spark, first_day, last_day)
        self._dimensions[GOLD.date].append(load_no, calendar)
        self._dimensions[GOLD.company].append(
            load_no, gold.dim_company(versions, first_day)
        )

        for name, kind in FACT_SPECS.items():
            keys = [key for key in (kind.label_key, kind.own_key) if key]
            for key, max_value in zip(
                keys, key_ranges[name].groupBy().max(*keys).first()
            ):
                max_keys[key] = max(max_keys.get(key, 0), max_value or 0)
        self._published.append(
            load_no, enforce_quality_gate(self._tables(load_no)), max_keys
        )

    def tables(self) -> Tables:
        """Return the tables as of the last published load. Later loads don't affect them."""
        if not (published_loads := self._published.loads()):
            raise LookupError("No load has been published yet.")
        return self._tables(published_loads[-1])

    def _tables(self, load_no: int) -> Tables:
        dimensions = {name: log.read(load_no) for name, log in self._dimensions.items()}
        return dimensions | {
            name: fact.read(as_of=load_no) for name, fact in self._facts.items()
        }

    def _rekeyed_days(
        self, load_no: int, versions: DataFrame, last_published: int
    ) -> AsOfIndex:
        """Index the date ranges whose company key is new or differs from the published one."""
        incoming_ids = F.broadcast(self._companies.mentioned_by(load_no))
        published_dim = self._dimensions[GOLD.company].read(last_published)
        old = published_dim.join(incoming_ids, "company_id", "left_semi")
        new = gold.dim_company(versions, EARLIEST_DAY).join(
            incoming_ids, "company_id", "left_semi"
        )
        changed = diff_histories(old, new, "company_id", ["company_key"]).drop(
            "old", "new"
        )
        added = new.join(
            F.broadcast(get_known_company_ids(old)), "company_id", "left_anti"
        )
        return gold.build_company_index(
            changed.unionByName(added.select(changed.columns))
        ).stored()

    def _merge_fact(
        self,
        load_no: int,
        feeds: Feeds,
        companies: AsOfIndex,
        rekeyed: AsOfIndex | None,
        max_keys: dict,
        kind: FactSpec,
    ) -> DataFrame:
        """Write a fact table's changed partitions and lookup dimension, and return its key ranges.

        See :func:`_compute_key_ranges` for the result. Labels are derived only from stored records,
        so a retried load assigns them the same keys.
        """
        fact = self._facts[kind.table]
        records = self._records[kind.table]
        if load_no not in (merged_loads := records.loads()):
            # After the first load, merging takes several passes, and the source may be expensive.
            feed = feeds[kind.rules.feed].select("seq", *kind.rules.fields)
            records.merge(load_no, materialize(feed) if merged_loads else feed)
        affected = self._concerned(load_no, companies, rekeyed, kind)
        current = affected.filter("weight > 0")

        existing_labels = self._dimensions[kind.lookup].read(
            *self._published.loads()[-1:]
        )
        new_labels = (
            current.select(kind.label)
            .distinct()
            .join(existing_labels, kind.label, "left_anti")
        )
        labels = existing_labels.unionByName(
            _assign_surrogate_keys(new_labels, kind.label, kind.label_key, max_keys)
        )
        if load_no not in fact.loads():
            labelled = join_skewed(current, labels, [kind.label], kind.rules.key)
            recomputed = companies.attach(
                labelled, "day", "company_key", salt_by=kind.rules.key
            )
            self._rewrite_months(load_no, affected, recomputed, max_keys, kind)

        key_ranges = materialize(_compute_key_ranges(fact.read(), kind))
        referenced_labels = labels.join(key_ranges, kind.label_key, "left_semi")
        self._dimensions[kind.lookup].append(load_no, referenced_labels)
        return key_ranges

    def _rewrite_months(
        self,
        load_no: int,
        affected: DataFrame,
        recomputed: DataFrame,
        max_keys: dict,
        kind: FactSpec,
    ) -> None:
        """Replace all facts of the ``affected`` records with ``recomputed``."""
        rules, fact = kind.rules, self._facts[kind.table]
        if stored_months := set(fact.holders()):
            stored_months &= fact.partitions_of(affected)
        stored = rows_with_keys(fact.read(stored_months), affected, rules.key)
        # Spark skips the join's shuffle only if the plan shows that the stored side is empty.
        diff = materialize(
            _diff_facts(stored if stored_months else stored.limit(0), recomputed, kind)
        )
        removed = diff.filter("old IS NOT NULL") if stored_months else diff.limit(0)
        added = _select_new_facts(diff)
        days = diff.select(
            F.explode(F.array("old.date_key", "new.date_key")).alias("date_key")
        )
        changed_months = fact.partitions_of(days.dropna())
        if kind.own_key:
            inserts = added.filter(F.isnull(kind.own_key)).drop(kind.own_key)
            keyed_inserts = _assign_surrogate_keys(
                inserts, rules.key, kind.own_key, max_keys
            )
            added = _select_new_facts(removed).unionByName(keyed_inserts)

        added = added.to(StructType.fromDDL(FACT_SCHEMAS[kind.table]))
        unchanged = rows_without_keys(fact.read(changed_months), removed, rules.key)
        fact.replace(load_no, added, changed_months, unchanged)

    def _concerned(
        self,
        load_no: int,
        companies: AsOfIndex,
        rekeyed: AsOfIndex | None,
        kind: FactSpec,
    ) -> DataFrame:
        """Return current (``weight`` 1) and prior (-1) rows of records whose facts may change."""
        records = self._records[kind.table]
        rules = kind.rules
        known_ids = companies.open_versions().select("company_id")
        affected = records.signed_changes(known_ids, load_no).withColumn(
            "day", to_day(rules.time)
        )
        if rekeyed is not None:
            existing = (
                records.rows(get_known_company_ids(rekeyed.pieces))
                .filter(F.col("load_no") != load_no)
                .withColumns({"day": to_day(rules.time), "weight": F.lit(1)})
                .drop("seq")
            )
            affected = affected.unionByName(
                rekeyed.attach_records(existing, rules.key, "day")
            )
        derived_columns = {
            "date_key": date_key("day"),
            kind.label: F.col(rules.category),
        }
        columns = [
            rules.key,
            "weight",
            "company_id",
            "day",
            rules.measure,
            *derived_columns,
        ]
        return materialize(affected.withColumns(derived_columns).select(columns))


def _diff_facts(stored: DataFrame, recomputed: DataFrame, kind: FactSpec) -> DataFrame:
    """Return records whose ``old`` and ``new`` facts differ, with any existing surrogate key."""
    value_columns = ["date_key", "company_key", kind.label_key, kind.rules.measure]
    old = stored.withColumn("old", F.struct(*value_columns)).drop(*value_columns)
    new = recomputed.select(kind.rules.key, F.struct(*value_columns).alias("new"))
    return old.join(new, kind.rules.key, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def _select_new_facts(diff: DataFrame) -> DataFrame:
    """Return the inserted and updated facts from a :func:`_diff_facts` result."""
    return diff.filter("new IS NOT NULL").select("*", "new.*").drop("old", "new")


def _compute_key_ranges(fact: DataFrame, kind: FactSpec) -> DataFrame:
    """Return the date key range and the maximum fact surrogate key, if any, per label key."""
    date_bounds = [
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    ]
    max_key_aggs = [F.max(kind.own_key).alias(kind.own_key)] if kind.own_key else []
    return fact.groupBy(kind.label_key).agg(*date_bounds, *max_key_aggs)


def _assign_surrogate_keys(
    rows: DataFrame, order: str, key: str, max_keys: dict[str, int]
) -> DataFrame:
    """Assign sequential surrogate keys, continuing from the key's high-water mark."""
    return number_rows(rows, [order], key).withColumn(
        key, F.col(key) + max_keys.get(key, 0)
    )
