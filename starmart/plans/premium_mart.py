"""The premium mart, updated incrementally to handle late-arriving and corrected data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.record_table import LatestRecordTable
from starmart.plans.running_totals import RunningTotals
from starmart.plans.silver import SILVER_SCHEMAS
from starmart.session import run_concurrently
from starmart.sources.loads import LoadLog
from starmart.sources.scratch import materialize, scratch_scope
from starmart.warehouse import marts
from starmart.warehouse.gold import build_company_timeline
from starmart.warehouse.silver import POLICIES, clean_companies, get_known_company_ids

PREMIUM_TOTALS_SCHEMA = (
    "city string, year smallint, month tinyint, unit double, "
    "policy_count bigint, units decimal(38,18)"
)
PREMIUM_TOTALS_MONTH = "year * 100 + month"


class PremiumMart:
    """Ingests both policy and company feeds, since a late-arriving city change restates premiums.

    A load affects the policies it changes and all policies of the companies in its company feed.
    Their contributions under the old company history are retracted, and their contributions under
    the new one are added. No other policies are re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._register = LoadLog(
            spark, f"{folder}/companies", SILVER_SCHEMAS["companies"]
        )
        self._policies = LatestRecordTable(spark, f"{folder}/policies", POLICIES)
        self._totals = RunningTotals(
            spark,
            f"{folder}/mart",
            PREMIUM_TOTALS_SCHEMA,
            marts.PREMIUM_MEASURES,
            PREMIUM_TOTALS_MONTH,
        )

    @scratch_scope()
    def refresh(
        self, load_no: int, company_feed: DataFrame, policy_feed: DataFrame
    ) -> None:
        """Apply a load. Completed loads are skipped; an interrupted load must be retried first."""
        completed_loads = self._totals.loads()
        if load_no in completed_loads:
            return
        incomplete_loads = {*self._register.loads(), *self._policies.loads()} - {
            *completed_loads,
            load_no,
        }
        if incomplete_loads:
            raise RuntimeError(
                f"Load {min(incomplete_loads)} was stopped midway; repeat it first."
            )
        run_concurrently(
            self.spark,
            {
                "companies": lambda: self._register.append(
                    load_no, clean_companies(company_feed)
                ),
                "policies": lambda: self._policies.merge(load_no, policy_feed),
            },
        )
        self._totals.add(load_no, self._corrections(load_no, completed_loads))

    def rows(self) -> DataFrame:
        """Return a snapshot of the current mart. Later loads don't affect it."""
        return marts.build_premium_mart(self._totals.current())

    def _corrections(self, load_no: int, completed_loads: list[int]) -> DataFrame:
        companies = self._register.read(*completed_loads, load_no)
        known_ids = get_known_company_ids(companies)
        policies = self._policies.rows(known_ids)
        if not completed_loads:
            return marts.aggregate_premiums_by_city_month(
                policies, build_company_timeline(companies)
            )

        incoming_ids = F.broadcast(get_known_company_ids(self._register.read(load_no)))
        changed = self._policies.signed_changes(known_ids, load_no)
        restated = (
            policies.filter(F.col("load_no") != load_no)
            .join(incoming_ids, "company_id", "left_semi")
            .withColumn("weight", F.explode(F.lit([-1, 1])))
        )
        columns = ["company_id", "start_date", "premium_amount", "weight"]
        affected = materialize(
            changed.select(columns).unionByName(restated.select(columns))
        )
        affected_ids = F.broadcast(get_known_company_ids(affected))

        def compute_subtotals(weight: int, observations: DataFrame) -> DataFrame:
            timeline = build_company_timeline(
                observations.join(affected_ids, "company_id", "left_semi")
            )
            signed_policies = affected.filter(F.col("weight") == weight)
            return marts.aggregate_premiums_by_city_month(
                signed_policies, timeline, F.lit(weight)
            )

        return compute_subtotals(-1, self._register.read(*completed_loads)).unionByName(
            compute_subtotals(1, companies)
        )


def diff_premium_marts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two mart snapshots, marking rows ``added``, ``removed``, ``restated`` or ``same``."""
    measures = ["premium_sum", "policy_count"]
    old_prefixed = old.withColumnsRenamed({name: f"old_{name}" for name in measures})
    change = (
        F.when(F.col("old_policy_count").isNull(), "added")
        .when(F.col("policy_count").isNull(), "removed")
        .when(
            F.expr("old_premium_sum = premium_sum AND old_policy_count = policy_count"),
            "same",
        )
        .otherwise("restated")
    )
    return old_prefixed.join(new, ["city", "year", "month"], "full").withColumn(
        "change", change
    )
