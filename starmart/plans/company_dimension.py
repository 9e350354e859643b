"""An incrementally merged SCD Type 2 company dimension with stable surrogate keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.numbering import number_rows
from starmart.plans.silver import SILVER_SCHEMAS
from starmart.sources.loads import KeyedTable, LoadLog
from starmart.sources.scratch import scratch_scope
from starmart.warehouse.gold import COMPANY_ATTRIBUTES, VALIDITY, build_company_versions
from starmart.warehouse.silver import clean_companies, get_known_company_ids

_SCHEMA = (
    "company_key bigint, company_id string, version_no bigint, name string, city string, "
    "industry string, valid_from date, valid_to date, is_current boolean, is_retired boolean"
)

# The columns that identify a version across loads, and the columns that a load may update.
_IDENTITY_COLUMNS = ["company_id", "valid_from", *COMPANY_ATTRIBUTES]
_VERSIONING_COLUMNS = ["version_no", "valid_to", "is_current"]


class CompanyDimension:
    """Company versions with stable surrogate keys, so that stored facts stay valid across loads.

    A late-arriving observation can split a version, or turn an observation that duplicated its
    predecessor into a real change. All observations are therefore retained, and the companies in
    a load are rebuilt from them; other companies are neither shuffled nor rewritten. A version
    that no longer exists is soft-deleted (``is_retired``), so its key is never reused.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._observations = LoadLog(
            spark, f"{folder}/observations", SILVER_SCHEMAS["companies"]
        )
        self._versions = KeyedTable(spark, f"{folder}/versions", _SCHEMA, "company_key")

    def loads(self) -> list[int]:
        """Return the numbers of the loads started so far, in order."""
        return self._observations.loads()

    def mentioned_by(self, load_no: int) -> DataFrame:
        """Return the IDs of the companies that appear in a load."""
        return get_known_company_ids(self._observations.read(load_no))

    @scratch_scope()
    def merge(self, load_no: int, company_feed: DataFrame) -> None:
        """Merge raw company records into the dimension. An already merged load is skipped."""
        if load_no in self._versions.loads():
            return
        self._observations.append(load_no, clean_companies(company_feed))
        affected_ids = F.broadcast(self.mentioned_by(load_no))
        history = self._observations.read(*self._observations.loads())
        rebuilt = build_company_versions(
            history.join(affected_ids, "company_id", "left_semi")
        )
        versions = self._versions.current()
        existing = versions.filter(~F.col("is_retired")).join(
            affected_ids, "company_id", "left_semi"
        )
        max_key = F.zeroifnull(versions.agg(F.max("company_key")).scalar())
        self._versions.upsert(load_no, _diff_versions(existing, rebuilt, max_key))

    def rows(self) -> DataFrame:
        """Return the latest snapshot of the dimension, excluding retired versions."""
        return (
            self._versions.current()
            .filter(~F.col("is_retired"))
            .withColumn("version_no", F.col("version_no").cast("int"))
            .select(
                "company_id",
                "version_no",
                "company_key",
                *COMPANY_ATTRIBUTES,
                *VALIDITY,
            )
        )


def _diff_versions(
    existing: DataFrame, rebuilt: DataFrame, max_key: Column
) -> DataFrame:
    """Return the versions to insert, update or retire. New versions get keys above ``max_key``."""
    old = existing.select(
        *_IDENTITY_COLUMNS, "company_key", F.struct(*_VERSIONING_COLUMNS).alias("old")
    )
    new = rebuilt.select(
        *_IDENTITY_COLUMNS, F.struct(*_VERSIONING_COLUMNS).alias("new")
    )
    changes = old.join(new, _IDENTITY_COLUMNS, "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    # Versions without a key sort first, so the keys assigned to them are contiguous.
    numbered = number_rows(
        changes, ["company_key", "company_id", "new.version_no"], "number"
    )
    return numbered.select(
        F.coalesce("company_key", max_key + F.col("number")).alias("company_key"),
        *_IDENTITY_COLUMNS,
        "new.*",
        F.col("new").isNull().alias("is_retired"),
    )
