"""Validates, parses and cleans raw sales lines.

Each step keeps its input columns and relies on Spark's column pruning to drop unused ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.functions.dates import iso_date, month_start
from weftworks.functions.numbers import (
    NumberParser,
    clip,
    finite,
    local_number,
    minmax_scale,
    plain_number,
    get_fast_parser,
)
from weftworks.functions.text import clean_label
from weftworks.operators.filters import where_parsed
from weftworks.sources.files import OK

# The last exported month is incomplete and would look like a drop in sales.
EXCLUDED_MONTH = date(2025, 1, 1)

# The plausible range of a price per square metre, in local currency.
PRICE_BOUNDS = (40_000.0, 700_000.0)

TYPED_COLUMNS = (
    "row_id month sku design size length_cm metres quantity area amount cost amount_usd"
).split()
CLEAN_COLUMNS = (
    "row_id month sku collection design size quantity area unit_price price cost_ratio"
).split()

_LOCALE_FORMATTED_COLUMNS = ("metres", "amount")
_IMPUTED_COLUMNS = ("area", "cost", "amount_usd")


def size_length(size: Column, quick: NumberParser | None = None) -> Column:
    """Parse the length from a size like ``200X300``: the number after its only capital Latin X."""
    separator_pos = F.instr(size, "X")
    return plain_number(
        F.when(separator_pos > 0, F.substr(size, separator_pos + 1)), quick
    )


def validate(sales: DataFrame, excluded_month: date = EXCLUDED_MONTH) -> DataFrame:
    """Add ``month``, ``length_cm`` and ``status``.

    The status is the first match among ``bad_date``, ``excluded_month``, ``bad_size`` and ``ok``.
    """
    parsed_cols = {
        "month": month_start(iso_date(F.col("period_raw"))),
        "length_cm": size_length(F.col("size"), get_fast_parser(sales)),
    }
    month = F.col("month")
    status = (
        F.when(month.isNull(), "bad_date")
        .when(month == excluded_month, "excluded_month")
        .when(F.isnull("length_cm"), "bad_size")
        .otherwise(OK)
    )
    return sales.withColumns(parsed_cols).withColumn("status", status)


def get_accepted_lines(
    sales: DataFrame, excluded_month: date = EXCLUDED_MONTH
) -> DataFrame:
    """Return the raw lines that pass validation, with ``month`` and ``length_cm``."""
    return where_parsed(validate(sales, excluded_month), F.col("status") == OK).drop(
        "status"
    )


def get_rejected_lines(
    sales: DataFrame, excluded_month: date = EXCLUDED_MONTH
) -> DataFrame:
    """Return the raw lines that fail validation, with their status as ``reason``."""
    rejected = where_parsed(validate(sales, excluded_month), F.col("status") != OK)
    return rejected.drop("length_cm").withColumnRenamed("status", "reason")


def parse_lines(sales: DataFrame, excluded_month: date = EXCLUDED_MONTH) -> DataFrame:
    """Return valid lines with numeric columns parsed and ``quantity`` derived.

    ``collection`` is normalized to its base name, and the raw value is kept in ``label``.

    Roll goods are sold by the metre, so their ``quantity`` is a fraction of a roll. Lines without
    metres use the piece count. Returns stay negative, and unparseable numbers become null.
    """
    rolls = finite(F.try_divide("metres", F.col("length_cm") * 0.01))
    quick = get_fast_parser(sales)
    return (
        get_accepted_lines(sales, excluded_month)
        .withColumns(
            {
                "label": F.col("collection"),
                "collection": clean_label(F.col("collection")),
                **{
                    name: local_number(F.col(f"{name}_raw"), quick)
                    for name in _LOCALE_FORMATTED_COLUMNS
                },
                **{
                    name: plain_number(F.col(f"{name}_raw"), quick)
                    for name in _IMPUTED_COLUMNS
                },
            }
        )
        .withColumn("quantity", F.coalesce(rolls, finite(F.col("pieces"))))
    )


def clean_lines(
    lines: DataFrame, price_bounds: tuple[float, float] = PRICE_BOUNDS
) -> DataFrame:
    """Impute missing measures in parsed lines, and add ``unit_price``, ``price``, ``cost_ratio``.

    ``unit_price`` is the clipped price per square metre, and ``price`` is that value min-max
    scaled over all lines. The required global statistics are computed eagerly in a single scan.
    """
    stats = _compute_global_stats(lines, price_bounds)
    unit_price = _unit_price(F.col("amount"), F.col("area"), price_bounds)
    return (
        lines.withColumns(
            {name: F.coalesce(name, stats[name]) for name in _IMPUTED_COLUMNS}
        )
        .withColumn("unit_price", unit_price)
        .withColumns(
            {
                "price": minmax_scale(
                    F.col("unit_price"), stats["lowest"], stats["highest"]
                ),
                "cost_ratio": finite(F.try_divide("cost", "amount_usd")),
            }
        )
    )


def _unit_price(amount: Column, area: Column, bounds: tuple[float, float]) -> Column:
    # A non-zero amount with zero area gives an infinite price, which is clipped to the bounds.
    zero_area_price = F.when(amount != 0, amount * float("inf"))
    return clip(F.when(area == 0, zero_area_price).otherwise(amount / area), *bounds)


def _compute_global_stats(
    lines: DataFrame, bounds: tuple[float, float]
) -> dict[str, Column]:
    """Compute imputation means and the ``lowest`` and ``highest`` unit price after imputation."""
    amount, area = F.col("amount"), F.col("area")
    # All null areas are imputed with the same mean, so the min and max amounts of those lines
    # determine their price range. This avoids a second scan once the mean is known.
    priced = lines.withColumns(
        {
            "known": _unit_price(amount, area, bounds),
            "pending": F.when(area.isNull(), amount),
        }
    )
    stats = priced.agg(
        *(F.avg(name).alias(name) for name in _IMPUTED_COLUMNS),
        *(
            F.array(F.min(name), F.max(name)).alias(name)
            for name in ("known", "pending")
        ),
    )
    prices = F.concat(
        "known", F.transform("pending", lambda x: _unit_price(x, area, bounds))
    )
    row = stats.select(
        *_IMPUTED_COLUMNS,
        F.array_min(prices).alias("lowest"),
        F.array_max(prices).alias("highest"),
    ).first()
    return {name: F.lit(value).cast("double") for name, value in row.asDict().items()}
