"""The production plan: a program allocation and the output tables derived from it."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.dates import SECONDS_PER_HOUR
from weftworks.operators.ranking import rank_within
from weftworks.plans.looms import allocation
from weftworks.plans.looms.allocation import (
    LOOM_KEY,
    DEFAULT_RULES,
    TICKS_PER_HOUR,
    PlanRules,
)
from weftworks.plans.looms.areas import compute_area_kpis
from weftworks.plans.looms.ingest import PROGRAMS_SHEET, QUEUE_SHEET, PlanWorkbooks

_WORK_ORDER = ["name_hours", "tier_cm", "row_id"]


class ProductionPlan:
    """Allocates programs to the looms of every file, given program rows and typed queue rows."""

    def __init__(
        self, programs: DataFrame, queue: DataFrame, rules: PlanRules = DEFAULT_RULES
    ):
        self.programs, self.rules = programs, rules
        self.usable = allocation.usable_programs(programs)
        self.capacity = allocation.compute_free_capacity(queue, rules)

    @classmethod
    def of_workbooks(
        cls, workbooks: PlanWorkbooks, rules: PlanRules = DEFAULT_RULES
    ) -> "ProductionPlan":
        programs, queue = (
            workbooks.rows(sheet).withColumnRenamed("sheet_row", "row_id")
            for sheet in (PROGRAMS_SHEET, QUEUE_SHEET)
        )
        return cls(programs, queue, rules)

    @cached_property
    def tiers(self) -> DataFrame:
        return allocation.fill_tiers(self.usable, self.capacity)

    @cached_property
    def chosen(self) -> DataFrame:
        """The selected program rows, computed once and reused by all output tables."""
        return allocation.choose_programs(self.usable, self.tiers, self.rules)

    def work_lists(self) -> DataFrame:
        """Return the selected programs with their ``position`` on each loom, shortest first."""
        ranked = rank_within(
            self._with_name_hours(), LOOM_KEY, {"position": _WORK_ORDER}
        )
        return ranked.select(
            "row_id", *LOOM_KEY, "program", "hours", "tier_cm", "reason", "position"
        )

    def loads(self) -> DataFrame:
        """Return each available loom's capacity, ``program_count`` and allocated ``ticks``."""
        return self._per_loom(self.chosen)

    def summary(self) -> DataFrame:
        """Return each available loom's hours, ordered programs and whether it is fully allocated."""
        sorted_programs = F.sort_array(
            F.collect_list(F.struct(*_WORK_ORDER, "program"))
        )
        looms = self._per_loom(
            self._with_name_hours(), sorted_programs["program"].alias("programs")
        )
        ticks = F.col("ticks")
        hours = F.rint(ticks.cast("double") * 100 / TICKS_PER_HOUR) / 100 + F.col(
            "extra_hours"
        )
        return looms.select(
            *LOOM_KEY,
            "snapshot_date",
            (F.rint(F.col("free_seconds") * 100 / SECONDS_PER_HOUR) / 100).alias(
                "free_hours"
            ),
            hours.alias("allocated_hours"),
            "program_count",
            F.concat_ws("|", "programs").alias("programs"),
            (ticks >= F.col("free_ticks")).alias("covered"),
        )

    def kpis(self) -> DataFrame:
        """Return the area KPIs of every loom with planned output."""
        return compute_area_kpis(self.programs, self.chosen, self.rules)

    def _with_name_hours(self) -> DataFrame:
        """Add the hours of each program name's first row as a sort key to keep duplicates together."""
        program_key = [*LOOM_KEY, "program"]
        name_hours = self.usable.groupBy(*program_key).agg(
            F.min_by("hours", "row_id").alias("name_hours")
        )
        return self.chosen.join(name_hours, program_key, "left")

    def _per_loom(self, selected: DataFrame, *extra_aggs: Column) -> DataFrame:
        aggs = {name: F.sum(name) for name in ("ticks", "extra_hours")}
        aggs["program_count"] = F.count("*")
        loads = selected.groupBy(*LOOM_KEY).agg(
            *(aggs[name].alias(name) for name in aggs), *extra_aggs
        )
        return self.capacity.join(loads, LOOM_KEY, "left").fillna(0, list(aggs))


def build_plan_report(summary: DataFrame, kpis: DataFrame) -> DataFrame:
    """Join a plan's summary to its KPIs, which are null for looms with no planned output."""
    return summary.join(kpis.drop("snapshot_date"), LOOM_KEY, "left")
