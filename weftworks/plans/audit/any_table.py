"""Schema-agnostic audits that need no rules. A rerun overwrites the previous run's outputs."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.functions.text import fold
from weftworks.operators import diff
from weftworks.operators.flaws import find_spelling_variants
from weftworks.operators.profile import profile_columns
from weftworks.plans.audit.spelling import suggest_corrections
from weftworks.runtime import measured
from weftworks.sources.sinks import write_table, write_tables


def run_table_audit(
    df: DataFrame,
    output_dir: str,
    names: Sequence[str] = (),
    origin: Sequence[str] = (),
) -> DataFrame:
    """Write a table's data quality issues and return its ``column_summary``.

    ``duplicates`` lists repeated rows, ignoring case and whitespace, and ``variants`` lists values
    that differ from a more frequent one only in case or whitespace. ``corrections`` covers typos
    in the ``names`` columns only, since similar codes and numbers are not errors. The summary adds
    the number of rows affected by variants and corrections to each column's profile.

    ``origin`` lists the lineage columns, such as source file and row number. They are not audited;
    instead ``findings`` reports every issue with its row's lineage. ``df`` is read several times.
    """
    with_lineage_df = df.toDF(*_sanitize_column_names(df.columns))
    names = _sanitize_column_names(names)
    df = with_lineage_df.drop(*origin)
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    normalized_df = with_lineage_df.withColumns(
        {name: fold(F.col(name)) for name in string_cols}
    )
    counts_df = normalized_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    tables = {"duplicates": counts_df.where(F.col("copies") > 1)}
    if string_cols:
        tables["variants"] = find_spelling_variants(df, string_cols)
    if names:
        tables["corrections"] = suggest_corrections(df, names)
    written_tables = write_tables(tables, output_dir)
    if origin:
        findings = [
            _find_duplicate_rows(normalized_df, origin),
            *_find_misspelled_cells(
                with_lineage_df, string_cols, origin, written_tables
            ),
        ]
        write_table(reduce(DataFrame.union, findings), f"{output_dir}/findings")

    summary_df = profile_columns(df)
    metric_specs = [
        ("variant_rows", "variants", "row_count"),
        ("misspelt_rows", "corrections", "spelling_count"),
    ]
    for metric, table_name, count_col in metric_specs:
        if table_name in written_tables:
            totals_df = (
                written_tables[table_name]
                .groupBy("column_name")
                .agg(F.sum(count_col).alias(metric))
            )
            summary_df = summary_df.join(totals_df, "column_name", "left").fillna(
                0, metric
            )
    return write_table(summary_df, f"{output_dir}/column_summary")


def run_table_comparison(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    output_dir: str,
    origin: Sequence[str] = (),
) -> DataFrame:
    """Compare each table with the previous one on the columns common to all tables.

    Writes and returns the ``differences``, in which the tables are numbered from 1, and writes
    their ``change_counts``. Rows are deduplicated by key, keeping the one whose values sort first.
    ``origin`` columns are not compared; each difference includes them for its old and new row.
    """
    tables, keys = [
        df.toDF(*_sanitize_column_names(df.columns)) for df in tables
    ], _sanitize_column_names(keys)
    common_cols = [
        name for name in tables[0].columns if all(name in df.columns for df in tables)
    ]
    snapshots = (
        df.select(F.lit(table_no).cast("bigint").alias("_table"), *common_cols)
        for table_no, df in enumerate(tables, start=1)
    )
    deduped_df = diff.deduplicate_snapshots(
        reduce(DataFrame.union, snapshots), "_table", keys, F.struct(*common_cols)
    )
    table_numbers_df = tables[0].sparkSession.range(1, len(tables))
    pairs_df = table_numbers_df.select("id", F.col("id") + 1).toDF(
        *diff.SNAPSHOT_PAIR_COLUMNS
    )

    aligned_df = diff.align_snapshots(
        deduped_df, pairs_df, "_table", keys, [n for n in common_cols if n not in keys]
    )
    for side, name in product(("old", "new"), origin):
        row = F.col(side)
        aligned_df = aligned_df.withColumns(
            {f"{side}_{name}": row[name], side: row.dropFields(name)}
        )
    diff_df = diff.compute_diff(aligned_df)
    written_df = write_table(diff_df, f"{output_dir}/differences")
    write_table(
        diff.count_changes(written_df, pairs_df, keys), f"{output_dir}/change_counts"
    )
    return written_df


def _find_duplicate_rows(normalized_df: DataFrame, origin: Sequence[str]) -> DataFrame:
    """Return a finding for each repeat of a row, with its first occurrence in ``prefer``."""
    content = F.struct(*normalized_df.drop(*origin).columns).alias("content")
    keyed_df = normalized_df.select(F.struct(*origin).alias("origin"), content)
    groups_df = keyed_df.groupBy("content").agg(
        F.min("origin").alias("first"), F.count("*").alias("rows")
    )
    null_string = F.lit(None).cast("string")
    return (
        keyed_df.join(measured(groups_df.where(F.col("rows") > 1)), "content")
        .where(F.col("origin") != F.col("first"))
        .select(
            "origin.*",
            F.lit("duplicate").alias("issue"),
            null_string.alias("column_name"),
            null_string.alias("value"),
            F.concat_ws(":", *(F.col("first")[name] for name in origin)).alias(
                "prefer"
            ),
        )
    )


def _find_misspelled_cells(
    df: DataFrame,
    string_cols: Sequence[str],
    origin: Sequence[str],
    issue_tables: Mapping[str, DataFrame],
) -> Iterator[DataFrame]:
    """Yield findings for the cells that match ``variants`` or ``corrections``."""
    value = F.col("value")
    issue_specs = [
        ("variant", "variants", {"variant": value}, "usual"),
        ("misspelt", "corrections", {"spelling": fold(value)}, "correction"),
    ]
    for issue, table_name, join_key, suggestion_col in issue_specs:
        if table_name in issue_tables:
            cells_df = df.unpivot(
                list(origin), string_cols, "column_name", "value"
            ).withColumns(join_key)
            matched_df = cells_df.join(
                issue_tables[table_name], ["column_name", *join_key]
            )
            yield matched_df.select(
                *origin, F.lit(issue), "column_name", value, suggestion_col
            )


def _sanitize_column_names(columns: Sequence[str]) -> list[str]:
    """Replace dots and backticks, which Spark would parse as syntax, with underscores."""
    return [name.replace(".", "_").replace("`", "_") for name in columns]
