"""What a planning file's path says, as in ``site_000012/LoomAllocation202505230900_.xlsx``.

Paths of one site sort by date and time of issue, so a greater path is a newer file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_PREFIX = "LoomAllocation"
SITE_DAY_KEY = ["site", "snapshot_date"]


def site(path: Column | str = "file_path") -> Column:
    """Extract the site from the first path segment."""
    return F.substring_index(path, "/", 1)


def snapshot_date(
    path: Column | str = "file_path", prefix: str = FILE_PREFIX
) -> Column:
    """Parse the ``yyyyMMdd`` date after the last ``prefix``; null if it is missing or invalid."""
    # Prepend a slash so that a path without the prefix is not itself parsed as a date.
    digits = F.substring_index(F.concat(F.lit("/"), path), prefix, -1).substr(1, 8)
    pattern = r"(?s)\A((?!0000)\d{4})(\d\d)(\d\d)|\A.*"
    return F.regexp_replace(digits, pattern, "$1-$2-$3").try_cast("date")


def get_planning_files(df: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Return distinct source files with ``site`` and ``snapshot_date``, dropping undated files."""
    files = df.select("file_path").distinct()
    parsed_files = files.withColumns(
        {"site": site(), "snapshot_date": snapshot_date(prefix=prefix)}
    )
    return parsed_files.dropna()


def get_latest_files(df: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Return the latest source file in ``df`` for each site and day."""
    files_by_site_day = get_planning_files(df, prefix).groupBy(*SITE_DAY_KEY)
    return files_by_site_day.agg(F.max("file_path").alias("file_path"))
