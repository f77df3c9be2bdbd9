"""Persisted history of daily loom KPIs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.operators.keys import replace_older_groups
from weftworks.plans.looms.allocation import DEFAULT_RULES, PlanRules
from weftworks.plans.looms.plan import ProductionPlan
from weftworks.plans.looms.snapshots import SITE_DAY_KEY, get_planning_files
from weftworks.runtime import materialize
from weftworks.sources.stored_table import StoredTable

_SCHEMA = """
    site string, snapshot_date date, machine string, file_path string,
    program_area double, cloth_area double, cloth_pct double"""


class KpiHistory:
    """Stores the KPIs of the latest file per site and day, regardless of arrival order.

    A file without KPIs is stored as a placeholder row with a null machine, so that it still
    replaces the previous version. A load rewrites only the days present in its input.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: PlanRules = DEFAULT_RULES
    ):
        self._rules = rules
        self._table = StoredTable(
            spark, path, _SCHEMA, part=F.unix_date("snapshot_date")
        )

    def apply(self, programs: DataFrame, queue: DataFrame) -> None:
        """Compute and upsert the KPIs for the source files of ``queue``. This is idempotent."""
        self._merge(self._kpis_by_file(programs, queue))

    def backfill(self, programs: DataFrame, queue: DataFrame) -> None:
        """Replay historical files: upsert each site and day's first version, then its revisions."""
        kpis = materialize(self._kpis_by_file(programs, queue))
        first_versions = kpis.groupBy(*SITE_DAY_KEY).agg(
            F.min("file_path").alias("file_path")
        )
        self._merge(kpis.join(first_versions, "file_path", "left_semi"))
        self._merge(kpis.join(first_versions, "file_path", "left_anti"))

    def read(self) -> DataFrame:
        """Return one row per site, day and loom, excluding placeholder rows."""
        return self._table.read().where(F.isnotnull("machine"))

    def _kpis_by_file(self, programs: DataFrame, queue: DataFrame) -> DataFrame:
        kpis = ProductionPlan(programs, queue, self._rules).kpis().drop("snapshot_date")
        return get_planning_files(queue, self._rules.file_prefix).join(
            kpis, "file_path", "left"
        )

    def _merge(self, kpis: DataFrame) -> None:
        self._table.merge(
            kpis, partial(replace_older_groups, keys=SITE_DAY_KEY, version="file_path")
        )
