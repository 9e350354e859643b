"""Reports on feed data quality and rejected rows, for sharing with upstream data providers."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, to_day, month_of, parse_utc_timestamp
from starmart.functions.numbers import parse_number
from starmart.operators.quality import flag_superseded, profile_text
from starmart.operators.relational import union_labelled
from starmart.session import run_concurrently
from starmart.sources.tables import FEED_FIELDS, Feeds
from starmart.warehouse import silver
from starmart.warehouse.silver import RECORD_FAULTS, RECORD_FEEDS, RecordRules

_TIME_FIELDS = {
    "company_feed": "created_at",
    **{rules.feed: rules.time for rules in RECORD_FEEDS},
}


def map_record_feeds(
    feeds: Feeds, transform: Callable[[RecordRules, DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the review and policy feeds and union the results, labelled by ``feed``."""
    results = {
        rules.feed: transform(rules, feeds[rules.feed]) for rules in RECORD_FEEDS
    }
    return union_labelled("feed", results)


def parse_times(feeds: Feeds) -> DataFrame:
    """Return each feed row's UTC timestamp and date key (null if unparseable), with ``landed_on``."""
    raw_timestamps = {
        name: feeds[name].select("seq", "landed_on", F.col(field).alias("utc_time"))
        for name, field in _TIME_FIELDS.items()
    }
    return (
        union_labelled("feed", raw_timestamps)
        .withColumn("utc_time", parse_utc_timestamp("utc_time"))
        .withColumn("date_key", date_key(to_day("utc_time")))
    )


def parse_numbers(feeds: Feeds) -> DataFrame:
    """Parse each raw rating and premium into ``value``, which is null if unparseable."""
    return map_record_feeds(
        feeds,
        lambda rules, feed: feed.select(
            "seq", parse_number(rules.measure).alias("value")
        ),
    )


def profile(feeds: Feeds) -> DataFrame:
    """Profile each raw string column; see :func:`profile_text`."""
    profiles = {
        name: profile_text(feeds[name], fields) for name, fields in FEED_FIELDS.items()
    }
    return union_labelled("feed", profiles)


def compute_arrival_delays(feeds: Feeds) -> DataFrame:
    """Summarize the delay in days from event time to landing, per feed and landing month.

    The quantiles are exact. Spark keeps one counter per distinct delay, and delays are whole days,
    so the aggregation state is bounded by the date range rather than the row count.
    """

    def delay_quantile(probability: float) -> Column:
        return F.expr(
            f"percentile_disc({probability}) WITHIN GROUP (ORDER BY delay)"
        ).cast("int")

    return (
        parse_times(feeds)
        .withColumn("delay", F.datediff("landed_on", to_day("utc_time")))
        .groupBy("feed", month_of("landed_on").alias("landed_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("delay").isNull()).alias("undated_count"),
            delay_quantile(0.5).alias("median_delay"),
            delay_quantile(0.95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def discarded_companies(company_feed: DataFrame) -> DataFrame:
    """Return the company feed rows rejected during cleaning; see :func:`discarded_rows`."""
    fields = FEED_FIELDS["company_feed"]
    parsed = silver.parse_company_feed(company_feed.withColumn("raw", F.array(*fields)))
    reasons = {
        "bad_id": ~silver.is_valid_company_id().eqNullSafe(True),
        "bad_date": F.col("created_at").isNull(),
        "repeated": F.col("superseded"),
    }
    return _select_rejected_rows(
        flag_superseded(parsed, fields, "seq"), fields, reasons
    )


def discarded_records(
    rules: RecordRules, feed: DataFrame, known: DataFrame
) -> DataFrame:
    """Return the review or policy rows rejected during cleaning; see :func:`discarded_rows`."""
    keyed = feed.withColumns(
        {"raw": F.array(*rules.fields), rules.key: rules.standard_key()}
    )
    parsed = rules.with_typed_values(flag_superseded(keyed, [rules.key], "seq"))
    reasons = {reason: F.col(reason) for reason in ("superseded", *RECORD_FAULTS)}
    return _select_rejected_rows(
        rules.with_faults(parsed, known), rules.fields, reasons
    )


def discarded_rows(feeds: Feeds, known: DataFrame) -> DataFrame:
    """Return every feed row rejected during cleaning, with the first ``reason`` that applies.

    ``raw_id`` is the row's first field and ``delivered`` maps all its fields to their raw text.
    """
    jobs = {"company_feed": partial(discarded_companies, feeds["company_feed"])}
    for rules in RECORD_FEEDS:
        jobs[rules.feed] = partial(discarded_records, rules, feeds[rules.feed], known)
    return union_labelled("feed", run_concurrently(known.sparkSession, jobs))


def find_orphan_ids(feeds: Feeds) -> DataFrame:
    """Return referenced company ids that are missing from the cleaned company feed.

    ``cause`` is either ``rejected`` (dropped during cleaning) or ``never_sent``.
    """
    references = map_record_feeds(
        feeds,
        lambda _, feed: feed.filter(F.col("company_id").isNotNull())
        .groupBy(silver.normalize_company_id().alias("company_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("landed_on").alias("first_landed"),
            F.max("landed_on").alias("last_landed"),
        ),
    )
    is_accepted = silver.is_valid_company_id() & F.bool_or(
        F.col("created_at").isNotNull()
    )
    by_company = silver.parse_company_feed(feeds["company_feed"]).groupBy("company_id")
    cause = F.when(F.col("accepted").isNull(), "never_sent").otherwise("rejected")
    return (
        references.join(
            by_company.agg(is_accepted.alias("accepted")), "company_id", "left"
        )
        .filter(~F.col("accepted").eqNullSafe(True))
        .select(*references.columns, cause.alias("cause"))
    )


def find_redelivery_conflicts(feeds: Feeds, known: DataFrame) -> DataFrame:
    """Return records that were redelivered with conflicting values.

    ``lost`` is true when the latest copy is invalid and superseded a valid one. Identical copies
    are deduplicated first, so each variant is parsed only once.
    """

    def find_conflicts(rules: RecordRules, feed: DataFrame) -> DataFrame:
        value_columns = [field for field in rules.fields if field != rules.key]
        variants = feed.groupBy(
            rules.standard_key().alias("record_id"), *value_columns
        ).agg(F.count("*").alias("copies"), F.max("seq").alias("seq"))
        return (
            rules.with_faults(rules.with_typed_values(variants), known)
            .groupBy("record_id")
            .agg(
                F.sum("copies").alias("copies"),
                F.count("*").alias("variants"),
                F.max("seq").alias("last_seq"),
                (F.bool_or("is_valid") & ~F.max_by("is_valid", "seq")).alias("lost"),
            )
            .filter("variants > 1")
        )

    return map_record_feeds(feeds, find_conflicts)


def find_early_arriving_records(feeds: Feeds) -> DataFrame:
    """Return otherwise valid records that landed before their company was registered.

    ``released_on`` is the landing date of the company's first valid row, or null if still pending.
    ``measure``, ``time`` and ``category`` hold the record's cleaned values.
    """
    registration_dates = (
        silver.get_valid_observations(feeds["company_feed"])
        .groupBy("company_id")
        .agg(F.min("landed_on").alias("released_on"))
    )
    records = map_record_feeds(
        feeds,
        lambda rules, feed: rules.last_copies(feed)
        .filter(rules.has_sound_values() & F.col("company_id").isNotNull())
        .select(
            F.col(rules.key).alias("record_id"),
            "company_id",
            F.col("landed_on").alias("parked_on"),
            "seq",
            F.col(rules.measure).alias("measure"),
            F.col(rules.time).alias("time"),
            F.col(rules.category).alias("category"),
        ),
    )
    # Safe to broadcast: one narrow row per valid company id, bounded by ``MAX_COMPANIES``.
    return (
        records.join(F.broadcast(registration_dates), "company_id", "left")
        .withColumn("waited_days", F.datediff("released_on", "parked_on"))
        .filter("waited_days > 0 OR released_on IS NULL")
    )


def compute_daily_health(feeds: Feeds, known: DataFrame) -> DataFrame:
    """Count total rows, validation failures and valid rows per record feed and landing date.

    Supports both batch and streaming DataFrames.
    """
    flags = map_record_feeds(
        feeds,
        lambda rules, feed: rules.with_faults(rules.typed(feed), known).select(
            "landed_on", *RECORD_FAULTS, "is_valid"
        ),
    )
    reported_faults = ("bad_number", "out_of_range", "bad_date", "unknown_company")
    return flags.groupBy("feed", "landed_on").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(fault).alias(fault) for fault in reported_faults),
        F.count_if("is_valid").alias("valid_count"),
    )


def _select_rejected_rows(
    df: DataFrame, fields: Sequence[str], reasons: Mapping[str, Column]
) -> DataFrame:
    """Select rows matching a rejection reason. ``raw`` must hold the unparsed values of ``fields``."""
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in reasons.items())
    )
    return df.filter(reason.isNotNull()).select(
        "seq",
        F.get("raw", 0).alias("raw_id"),
        reason.alias("reason"),
        "landed_on",
        F.map_from_arrays(F.lit(list(fields)), "raw").alias("delivered"),
    )
