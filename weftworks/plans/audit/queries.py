"""Audit queries, mostly over the ``price_lists`` and ``audit_rules`` tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.operators.flaws import find_duplicate_files
from weftworks.plans.audit import cleaning, spelling, versions
from weftworks.plans.audit.any_table import run_table_audit
from weftworks.plans.audit.master import PriceMaster
from weftworks.plans.sales.ingest import ingest_sales
from weftworks.runtime import create_scratch_dir
from weftworks.sources.any_workbooks import (
    LINEAGE_COLUMNS,
    read_workbooks_with_merged_schema,
)
from weftworks.sources.files import read_files
from weftworks.sources.tables import read_table, table_path


def _read_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_lists")


def workbook_audit_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Write the sales workbooks' duplicates and misspellings, and return their column summary."""
    ingested = ingest_sales(
        read_files(spark, table_path(data_dir, "sales_workbooks"), ".xlsx")
    )
    return run_table_audit(
        ingested.rows,
        output_dir or create_scratch_dir(spark),
        ["collection"],
        LINEAGE_COLUMNS,
    )


def workbook_findings_job(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Report duplicate rows and spelling variants in all program sheet columns, by file and row."""
    files_df = read_files(spark, table_path(data_dir, "plan_workbooks"), ".xlsx")
    output_dir = output_dir or create_scratch_dir(spark)
    run_table_audit(
        read_workbooks_with_merged_schema(files_df, "Programs").rows,
        output_dir,
        origin=LINEAGE_COLUMNS,
    )
    return spark.read.parquet(f"{output_dir}/findings")


def price_list_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Upsert all pending price list versions into the item master table and return it."""
    master = PriceMaster(spark, output_dir or create_scratch_dir(spark))
    master.catch_up(_read_price_lists(spark, data_dir))
    return master.read()


def audit_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows for an item within one version and flag the one to keep."""
    return cleaning.find_duplicate_rows(_read_price_lists(spark, data_dir))


def audit_fuzzy_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of item names within an edit distance of two."""
    return spelling.find_similar_name_pairs(_read_price_lists(spark, data_dir))


def approx_similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of item names with at least 85% similarity, so longer names allow more edits."""
    pairs_df = spelling.find_similar_name_pairs(
        _read_price_lists(spark, data_dir), spelling.SIMILARITY_TOLERANCE
    )
    return pairs_df.drop("count_a", "count_b")


def audit_fuzzy_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster item names by transitive fuzzy matches, with a canonical name for each cluster."""
    return spelling.cluster_names(_read_price_lists(spark, data_dir))


def audit_spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each rare spelling of an item name or brand to its most frequent fuzzy match."""
    return spelling.suggest_corrections(_read_price_lists(spark, data_dir))


def audit_rekeyed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changed keys by matching removed items to added items with similar names."""
    return versions.find_rekeyed_items(_read_price_lists(spark, data_dir))


def audit_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that change by more than 25% between versions, which suggests a typo."""
    return versions.find_price_jumps(_read_price_lists(spark, data_dir))


def audit_copied_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales and order exports that were delivered twice, so their rows are double-counted."""
    sales_df, orders_df = (
        find_duplicate_files(
            read_files(spark, table_path(data_dir, folder), extension)
        ).select(F.lit(folder).alias("folder"), "*")
        for folder, extension in (("sales_workbooks", ".xlsx"), ("order_files", ".csv"))
    )
    return sales_df.union(orders_df)
