"""Allocate weaving programs from each loom's backlog to fill its free hours.

Programs with the same cloth width form a *tier*. Tiers are processed from narrowest to widest and
allocated in full as long as they leave free time. The first tier that doesn't is the *boundary*.
It contributes its minimum *cover*, the size-limited subset of programs that fills the remaining
time with the least overshoot, or nothing if no cover exists. Overrun is preferred to idle time.

Each planning file is planned independently, and all looms of all files are processed in one job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.functions.dates import SECONDS_PER_HOUR, day_first_time, seconds_between
from weftworks.functions.numbers import finite
from weftworks.operators.cover import find_min_covers
from weftworks.plans.looms.snapshots import FILE_PREFIX, snapshot_date
from weftworks.runtime import materialize, measured

LOOM_KEY = ["file_path", "machine"]
TIER_KEY = [*LOOM_KEY, "tier_cm"]

# Durations are summed and compared as integer ticks (millionths of an hour), so results do not
# depend on summation order.
TICKS_PER_HOUR = 1_000_000
_TICKS_PER_DAY = 24 * TICKS_PER_HOUR

# Cap on the hours converted to ticks: far above any free time, but low enough that sums cannot
# overflow. Any excess is kept in `extra_hours` for ordering and reporting.
_TICKED_HOURS = 1e17


@dataclass(frozen=True)
class PlanRules:
    """Planning configuration: loom roster, deadline, maximum cover size and file name prefix."""

    roster: tuple[str, ...] = tuple(f"T{number:02d}" for number in range(1, 36))
    deadline_days: int = 1
    deadline_hour: int = 9
    cover_size: int = 6
    file_prefix: str = FILE_PREFIX

    def snapshot_date(self, path_col: str = "file_path") -> Column:
        return snapshot_date(path_col, self.file_prefix).alias("snapshot_date")

    def is_on_roster(self) -> Column:
        return F.col("machine").isin(*self.roster)

    def deadline(self, snapshot: Column) -> Column:
        offset = F.make_dt_interval(
            F.lit(self.deadline_days), F.lit(self.deadline_hour)
        )
        return snapshot.cast("timestamp_ntz") + offset


DEFAULT_RULES = PlanRules()


def to_hours(ticks: Column, extra_hours: Column) -> Column:
    """Convert ticks to fractional hours and add ``extra_hours``."""
    return ticks.cast("double") / TICKS_PER_HOUR + extra_hours


def parse_queue(queue: DataFrame) -> DataFrame:
    """Parse ``queue_end_raw`` into ``queue_end``, the time at which a loom's queued work ends."""
    return queue.withColumn("queue_end", day_first_time(F.col("queue_end_raw")))


def compute_free_capacity(
    queue: DataFrame, rules: PlanRules = DEFAULT_RULES
) -> DataFrame:
    """Return looms with free time before their file's deadline, based on their first queue row."""
    seconds = F.col("free_seconds")
    # Round up so an integer tick count reaches free_ticks exactly when it covers the free time.
    free_ticks = F.ceil(
        seconds.cast("decimal(18,0)") * TICKS_PER_HOUR / SECONDS_PER_HOUR
    )
    return (
        queue.where(rules.is_on_roster())
        .groupBy(*LOOM_KEY)
        .agg(F.min_by("queue_end", "row_id").alias("queue_end"))
        .select(*LOOM_KEY, rules.snapshot_date(), "queue_end")
        .withColumn("deadline", rules.deadline(F.col("snapshot_date")))
        .withColumn(
            "free_seconds", seconds_between(F.col("queue_end"), F.col("deadline"))
        )
        .where(seconds > 0)
        .withColumns(
            {
                "free_hours": seconds / SECONDS_PER_HOUR,
                "free_ticks": free_ticks.cast("bigint"),
            }
        )
    )


def usable_programs(programs: DataFrame) -> DataFrame:
    """Keep named programs with a finite, non-negative duration; add ``tier_cm`` and ``ticks``."""
    exact_hours = F.least("hours", F.lit(_TICKED_HOURS)).cast("decimal(24,6)")
    return programs.where(
        F.isnotnull("program") & (finite(F.col("hours")) >= 0)
    ).select(
        "row_id",
        *LOOM_KEY,
        "program",
        "hours",
        F.coalesce(finite(F.col("cloth_cm")), F.lit(0.0)).alias("tier_cm"),
        (exact_hours * TICKS_PER_HOUR).cast("decimal(24,0)").alias("ticks"),
        F.greatest(F.col("hours") - _TICKED_HOURS, F.lit(0.0)).alias("extra_hours"),
    )


def fill_tiers(programs: DataFrame, capacity: DataFrame) -> DataFrame:
    """Return each free loom's tiers with a ``status`` of ``whole``, ``boundary`` or ``unused``.

    ``gap_ticks`` is the free time remaining after all narrower tiers; it can be negative.
    """
    ticks = F.col("tier_ticks")
    gap = F.col("gap_ticks")
    status = F.when(ticks < gap, "whole").when(gap > 0, "boundary").otherwise("unused")
    width_window = Window.partitionBy(LOOM_KEY).orderBy("tier_cm")
    preceding_window = width_window.rowsBetween(Window.unboundedPreceding, -1)
    ticks_before, extra_before = (
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
        for name in ("tier_ticks", "extra")
    )
    return (
        programs.groupBy(*TIER_KEY)
        .agg(
            F.count("*").alias("program_count"),
            F.sum("ticks").alias("tier_ticks"),
            F.sum("extra_hours").alias("extra"),
        )
        .join(capacity, LOOM_KEY)
        .withColumns({"ticks_before": ticks_before, "extra_before": extra_before})
        .withColumn("tier_hours", to_hours(ticks, F.col("extra")))
        .withColumn(
            "hours_before", to_hours(F.col("ticks_before"), F.col("extra_before"))
        )
        .withColumn("gap_ticks", F.col("free_ticks") - F.col("ticks_before"))
        .withColumn("status", status)
    )


def choose_programs(
    programs: DataFrame, tiers: DataFrame, rules: PlanRules = DEFAULT_RULES
) -> DataFrame:
    """Select and materialize the programs to weave, with ``reason`` ``whole`` or ``cover``."""
    candidates = materialize(
        _with_gaps(programs, tiers.where(F.col("status") != "unused"), days=1)
    )
    whole_tier_programs = candidates.where(F.size("gaps") == 0).withColumn(
        "reason", F.lit("whole")
    )
    covers = materialize(_find_covers(candidates, rules, days=1)).withColumn(
        "reason", F.lit("cover")
    )
    return whole_tier_programs.unionByName(covers.drop("target_no")).select(
        *programs.columns, "reason"
    )


def summarize_boundary_covers(
    programs: DataFrame, tiers: DataFrame, rules: PlanRules = DEFAULT_RULES
) -> DataFrame:
    """Return one cover summary row per boundary tier, including tiers without a cover."""
    boundary_tiers = measured(tiers.where(F.col("status") == "boundary"))
    covers = (
        _find_covers(_with_gaps(programs, boundary_tiers, days=1), rules, days=1)
        .groupBy(*TIER_KEY)
        .agg(
            to_hours(F.sum("ticks"), F.sum("extra_hours")).alias("cover_hours"),
            F.count("*").alias("cover_count"),
            F.array_join(F.sort_array(F.collect_list("row_id")), ",").alias("row_ids"),
        )
    )
    return (
        boundary_tiers.join(covers, TIER_KEY, "left")
        .select(
            *TIER_KEY,
            F.col("program_count").alias("candidates"),
            hours_left(F.col("ticks_before")).alias("gap_hours"),
            F.isnotnull("cover_count").alias("covered"),
            "cover_hours",
            "cover_count",
            "row_ids",
        )
        .fillna({"cover_hours": 0.0, "cover_count": 0, "row_ids": ""})
    )


def hours_left(ticks: Column) -> Column:
    """Subtract a duration from a loom's free hours. The sign and any zero result are exact."""
    difference = F.col("free_seconds") * TICKS_PER_HOUR - ticks * SECONDS_PER_HOUR
    return difference.cast("double") / (TICKS_PER_HOUR * SECONDS_PER_HOUR)


def schedule_backlog(
    programs: DataFrame,
    capacity: DataFrame,
    rules: PlanRules = DEFAULT_RULES,
    days: int = 7,
) -> DataFrame:
    """Assign a ``day_no`` to each usable program of the free looms, or null beyond ``days``.

    Each additional day adds 24 hours, and overshoot or unfilled time carries over. No loop over
    days is needed: all narrower tiers are exhausted before a tier starts, so its gap on each day is
    known in advance. Programs not selected by a cover are scheduled together on the first day that
    the rest of their tier fits.
    """
    backlog = materialize(_with_gaps(programs, fill_tiers(programs, capacity), days))
    join_keys = ["file_path", "row_id"]
    covers = _find_covers(backlog, rules, days).select(*join_keys, "target_no")
    whole_tier_day = F.size("gaps") + 1
    day_no = F.coalesce("target_no", F.when(whole_tier_day <= days, whole_tier_day))
    return backlog.join(covers, join_keys, "left").select(
        "row_id", *LOOM_KEY, "program", "hours", day_no.cast("bigint").alias("day_no")
    )


def _with_gaps(programs: DataFrame, tiers: DataFrame, days: int) -> DataFrame:
    """Join programs to their tier's ``gaps``, its free ticks on each day before it fits in full."""
    daily_gaps = (
        F.greatest(F.col("gap_ticks") + day * _TICKS_PER_DAY, F.lit(0))
        for day in range(days)
    )
    gaps = F.filter(F.array(*daily_gaps), lambda gap: gap <= F.col("tier_ticks")).cast(
        "array<bigint>"
    )
    return programs.join(tiers.select(*TIER_KEY, gaps.alias("gaps")), TIER_KEY)


def _find_covers(programs: DataFrame, rules: PlanRules, days: int) -> DataFrame:
    return find_min_covers(
        programs,
        TIER_KEY,
        "row_id",
        "ticks",
        "gaps",
        rules.cover_size,
        days,
        ["extra_hours"],
    )
