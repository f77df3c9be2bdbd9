"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns parsed from text without repeating the parsing.

    With ``df.where(condition)``, predicate pushdown would inline the parsing expression once per
    reference, even though no scan can use such a filter. Exploding to zero or one row returns the
    same rows and parses each value once.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )
