"""Compute woven areas per program and area KPIs per loom."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.numbers import divide_half_even, finite
from weftworks.plans.looms.allocation import LOOM_KEY, DEFAULT_RULES, PlanRules

CM2_PER_M2 = 10_000
KPI_COLUMNS = ["program_area", "cloth_area", "cloth_pct"]

_REQUIRED_MEASURES = ("loom_width_cm", "length_cm", "cloth_cm")


def lane_count() -> Column:
    """Count the lanes woven side by side, one per part of ``lane_path`` (``120x280`` has two)."""
    return (
        F.coalesce(F.regexp_count("lane_path", F.lit("x")), F.lit(0)).cast("bigint") + 1
    )


def has_measures() -> Column:
    """Check whether a program has all the measurements required for the KPIs."""
    has_width, has_length, has_cloth = (
        _as_double(name).isNotNull() for name in _REQUIRED_MEASURES
    )
    return has_width & has_length & has_cloth


def with_areas(programs: DataFrame) -> DataFrame:
    """Add ``lanes``, and ``program_area`` and ``cloth_area`` in square metres."""
    woven, cloth = _areas_cm2(_as_double)
    return programs.withColumns(
        {
            "lanes": lane_count(),
            "program_area": woven / CM2_PER_M2,
            "cloth_area": cloth / CM2_PER_M2,
        }
    )


def compute_area_kpis(
    programs: DataFrame, selected: DataFrame, rules: PlanRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each loom's woven area, cloth area and cloth percentage, rounded to two decimals.

    Planners refer to programs by name, so every row matching a selected name is included. Any null
    cloth area makes the loom's total null. Looms with no woven area are omitted. Arithmetic uses
    exact decimals and falls back to doubles on overflow, so sums never silently skip a row.
    """

    def strict_sum(name: str) -> Column:
        return F.when(F.count(name) == F.count("*"), F.try_sum(name)).alias(name)

    area_names = ["woven", "cloth", "wide_woven", "wide_cloth"]
    areas = _areas_cm2(lambda name: F.col(name).try_cast("decimal(18,6)")) + _areas_cm2(
        _as_double
    )
    totals = (
        programs.where(has_measures())
        .join(selected, [*LOOM_KEY, "program"], "left_semi")
        .withColumns(dict(zip(area_names, areas)))
        .groupBy(*LOOM_KEY)
        .agg(*map(strict_sum, area_names))
    )

    # Reserve six digits of precision so scaling to hundredths of a percent loses no decimals.
    woven, cloth = (F.col(name).try_cast("decimal(32,12)") for name in area_names[:2])
    woven_double, cloth_double = map(F.col, area_names[2:])
    program_area, cloth_area = (
        F.coalesce(F.bround(exact, -2).cast("double"), F.bround(fallback, -2))
        / CM2_PER_M2
        for exact, fallback in ((woven, woven_double), (cloth, cloth_double))
    )
    share_double = F.rint(F.try_divide(cloth_double, woven_double) * 10_000)
    return totals.where(F.coalesce(woven != 0, woven_double != 0)).select(
        *LOOM_KEY,
        rules.snapshot_date(),
        program_area.alias("program_area"),
        cloth_area.alias("cloth_area"),
        (F.coalesce(divide_half_even(cloth * 10_000, woven), share_double) / 100).alias(
            "cloth_pct"
        ),
    )


def _as_double(name: str) -> Column:
    return finite(F.col(name))


def _areas_cm2(get_measure: Callable[[str], Column]) -> tuple[Column, Column]:
    """Return a program's woven area and cloth area. Cloth area is null for more than three lanes.

    With multiple lanes, each lane's shortfall from the program length is added directly to the
    cloth area without being multiplied by a width. This matches the planners' formula.
    """
    length = get_measure("length_cm")
    lanes = lane_count()
    shortfall1, shortfall2, shortfall3 = (
        length - get_measure(f"lane{lane}_cm") for lane in (1, 2, 3)
    )
    shortfall = (
        F.when(lanes == 1, 0)
        .when(lanes == 2, shortfall1 + shortfall2)
        .when(lanes == 3, shortfall1 + shortfall2 + shortfall3)
    )
    return (
        get_measure("loom_width_cm") * length,
        get_measure("cloth_cm") * length + shortfall,
    )
