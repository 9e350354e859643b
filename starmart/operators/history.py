"""SCD Type 2 history: build versions with validity ranges from a log of observed states."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.relational import latest_per_key
from starmart.operators.sequences import Sequencer, apply_in_key_order


def build_versions(
    log: DataFrame,
    key: str,
    date_col: str,
    order_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build one SCD Type 2 row per entity version from a log of observations.

    Observations are ordered by ``date_col``, then ``order_cols``. Identical states within a day
    are deduplicated, keeping the latest. Each remaining observation whose ``tracked_cols`` differ
    from the previous one starts a version. A version ends the day before the next begins, so one
    superseded on the same day stays in the history with an empty validity range.

    Returns ``key``, ``version_no``, the tracked columns, ``valid_from``, ``valid_to`` (null
    while open), ``is_current`` and ``previous`` (the tracked values that this version replaced).
    """
    sort_cols = [date_col, *order_cols]

    def detect_changes(observations: DataFrame, sequencer: Sequencer) -> DataFrame:
        states = latest_per_key(
            observations, [key, date_col, *tracked_cols], order_cols
        )
        changes = (
            sequencer(states, sort_cols, tracked_cols)
            .filter(~F.struct(*tracked_cols).eqNullSafe(F.col("previous")))
            .select(
                key, *sort_cols, *tracked_cols, F.col("previous").alias("_replaced")
            )
        )
        return sequencer(changes, sort_cols, [date_col])

    valid_log = log.select(key, *sort_cols, *tracked_cols).filter(
        F.col(date_col).isNotNull()
    )
    return apply_in_key_order(valid_log, key, detect_changes).select(
        key,
        F.col("position").alias("version_no"),
        *tracked_cols,
        F.col(date_col).alias("valid_from"),
        F.date_sub(F.col("next")[date_col], 1).alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        F.col("_replaced").alias("previous"),
    )


def backdate_first_versions(versions: DataFrame, backdate_to: date | None) -> DataFrame:
    """Start first versions no later than ``backdate_to``, so earlier events still match one."""
    latest_start = F.when(F.col("version_no") == 1, F.lit(backdate_to).cast("date"))
    return versions.withColumn("valid_from", F.least("valid_from", latest_start))


def build_timeline(
    log: DataFrame,
    key: str,
    date_col: str,
    order_cols: Sequence[str],
    tracked_cols: Sequence[str],
    backdate_to: date,
) -> DataFrame:
    """Build a daily-grain history equivalent to the full versions backdated to ``backdate_to``.

    Lookups by date don't need intraday versions, so each day is aggregated to its first and last
    state and windows run over daily rows only. This takes a single pass over the log, regardless
    of key skew.

    Returns ``key``, the tracked columns, ``valid_from`` and ``valid_to``. A range can span
    several versions if a change was reverted on the same day.
    """
    valid_log = log.select(key, date_col, *order_cols, *tracked_cols).dropna(
        subset=[key, date_col]
    )
    observation = F.struct(*order_cols, F.struct(*tracked_cols).alias("state"))
    daily_states = (
        latest_per_key(valid_log, [key, date_col, *tracked_cols], order_cols)
        .groupBy(key, date_col)
        .agg(F.min(observation).alias("opening"), F.max(observation).alias("closing"))
        .withColumn(
            "day_no", F.row_number().over(Window.partitionBy(key).orderBy(date_col))
        )
    )

    def build_state(valid_from: Column, observation_col: str) -> Column:
        return F.struct(
            valid_from.alias("valid_from"),
            F.col(observation_col)["state"].alias("state"),
        )

    backdated_start = F.when(
        (F.col("day_no") == 1) & (F.col(date_col) > backdate_to), backdate_to
    )
    state_structs = F.array(
        build_state(backdated_start, "opening"), build_state(F.col(date_col), "closing")
    )
    states = daily_states.select(key, F.inline(state_structs)).filter(
        F.col("valid_from").isNotNull()
    )
    ranges = close_ranges(
        states.select(key, "valid_from", "state.*"), key, tracked_cols
    )
    return ranges.drop("is_current")


def close_ranges(states: DataFrame, key: str, tracked_cols: Sequence[str]) -> DataFrame:
    """Merge consecutive identical states into ranges, adding ``valid_to`` and ``is_current``.

    ``states`` has at most one row per key and ``valid_from``, so the size of each window partition
    is bounded by the number of days.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    state = F.struct(*tracked_cols)
    return (
        states.withColumn("_unchanged", state.eqNullSafe(F.lag(state).over(window)))
        .filter(~F.col("_unchanged"))
        .withColumn("valid_to", F.date_sub(F.lead("valid_from").over(window), 1))
        .select(
            key,
            *tracked_cols,
            "valid_from",
            "valid_to",
            F.isnull("valid_to").alias("is_current"),
        )
    )


def attribute_changes(versions: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Return one row per version and changed tracked attribute, excluding first versions.

    Adds ``attribute``, ``old_value`` and ``new_value`` to rows from :func:`build_versions`.
    """
    comparisons = (
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in tracked_cols
    )
    return (
        versions.filter(F.col("previous").isNotNull())
        .select("*", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
