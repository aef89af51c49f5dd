"""Cleaning and imputation of raw sales rows.

`clean_sales` applies these steps, and the result depends on their order:

1. Impute missing prices with the category median.
2. Impute any remaining prices with the overall median, including the prices imputed in step 1.
3. Impute missing product names with the most frequent name in the category.
4. Derive missing revenue as quantity times the unrounded price.
5. Round price and revenue to cents.
6. Parse the date and add the month columns.
7. Drop rows without an order ID or a date. These rows still contribute to the fill values.

Duplicate rows are kept, strings are compared exactly, and a null category is not treated as a
group. `priced_sales` and `clean_sales_without_imputation` return the same rows with fewer columns,
and skip the passes over the data that only the omitted columns need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    isnotnull,
    lit,
    min_by,
    percentile,
    struct,
    try_to_date,
    when,
)
from pyspark.sql.types import DateType

from tallyhouse.functions.dates import to_month_key, parse_date
from tallyhouse.functions.money import round_half_even
from tallyhouse.operators.columns import all_not_null, nan_to_null
from tallyhouse.operators.lookup import Lookup, ValueLookup
from tallyhouse.operators.order_statistics import ValueCounts
from tallyhouse.schema import SALES_COLUMNS, require_columns

_CATEGORY_COLUMN = "product_category"


class FillValues:
    """Imputation values computed lazily from a single scan of historical sales.

    The values can also be applied to other data, such as a feed. If ``names`` is false, the scan
    skips product names and none are imputed.
    """

    def __init__(self, history_df: DataFrame, names: bool = True) -> None:
        self._history = validate_sales(history_df)
        self._names = names
        self._learned: ValueLookup | None = None

    def learn(self) -> ValueLookup:
        """Return each category's exact ``median_price`` and most frequent name (``fill_name``).

        Ties go to the name that sorts first. The result is cached after the first call.
        """
        self._learned = self._learned or ValueLookup(self._table())
        return self._learned

    @property
    def overall_price(self) -> float | None:
        """The exact median of all prices after category-level imputation."""
        return self.learn().any_value("overall_price")

    def _table(self) -> DataFrame:
        counts = ValueCounts.from_counts(self._counts())
        if counts.small:
            return _compute_fills_single_partition(counts.table)
        medians = Lookup(
            counts.medians([_CATEGORY_COLUMN], "median_price"), [_CATEGORY_COLUMN]
        )
        imputed_price = coalesce("value", "median_price")
        imputed_counts = counts.changed(
            lambda df: medians.attach(df).withColumn("value", imputed_price)
        )
        names_df = counts.table.groupBy(_CATEGORY_COLUMN).agg(_most_frequent_name())
        overall_price = imputed_counts.medians([], "price").scalar()
        return medians.attach(names_df).withColumn("overall_price", overall_price)

    def _counts(self) -> DataFrame:
        """Count rows per category by price ``value`` (``weight``) and by ``name`` (``uses``)."""
        df = self._history.select(
            _CATEGORY_COLUMN,
            col("unit_price").alias("value"),
            col("product_name").alias("name"),
        )
        if not self._names:
            price_counts_df = df.groupBy(_CATEGORY_COLUMN, "value").agg(
                count("*").alias("weight")
            )
            return price_counts_df.withColumns(
                {"name": lit(None).cast("string"), "uses": lit(0)}
            )
        grouping_sets = [[_CATEGORY_COLUMN, "value"], [_CATEGORY_COLUMN, "name"]]
        return df.groupingSets(grouping_sets, *df.columns).agg(
            (count("*") * grouping("name")).alias("weight"),
            (count("name") * grouping("value")).alias("uses"),
        )


def _most_frequent_name() -> Column:
    return min_by("name", struct(-col("uses"), "name")).alias("fill_name")


def _compute_fills_single_partition(counts_df: DataFrame) -> DataFrame:
    """Compute the fill values from a small counts table in one query with no shuffle."""
    category_median = percentile("value", 0.5, col("weight")).over(
        Window.partitionBy(_CATEGORY_COLUMN)
    )
    overall_median = percentile(coalesce("value", "median_price"), 0.5, col("weight"))
    return (
        counts_df.withColumn(
            "median_price", when(all_not_null(_CATEGORY_COLUMN), category_median)
        )
        .withColumn("overall_price", overall_median.over(Window.partitionBy()))
        .groupBy(_CATEGORY_COLUMN, "median_price", "overall_price")
        .agg(_most_frequent_name())
    )


def validate_sales(raw_df: DataFrame) -> DataFrame:
    """Fail fast if any of the ten sales columns is missing, and convert NaN to null."""
    return nan_to_null(require_columns(raw_df, SALES_COLUMNS))


def fill_category_prices(sales_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing prices with the category median."""
    return _fill_from_lookup(fill_values, "median_price", sales_df, "unit_price")


def fill_remaining_prices(sales_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute prices that have no category median with the overall median."""
    return sales_df.withColumn(
        "unit_price", coalesce("unit_price", lit(fill_values.overall_price))
    )


def fill_product_names(sales_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing product names with the most frequent name in the category."""
    return _fill_from_lookup(fill_values, "fill_name", sales_df, "product_name")


def _fill_from_lookup(
    fill_values: FillValues, source_col: str, df: DataFrame, target_col: str
) -> DataFrame:
    joined_df = fill_values.learn().attach(df, source_col)
    return joined_df.withColumn(target_col, coalesce(target_col, source_col)).drop(
        source_col
    )


def derive_revenue(sales_df: DataFrame) -> DataFrame:
    """Compute missing revenue from quantity and price. Existing revenue is never overwritten."""
    derived_revenue = col("quantity") * col("unit_price")
    return sales_df.withColumn("revenue", coalesce("revenue", derived_revenue))


def round_money(sales_df: DataFrame) -> DataFrame:
    """Round price and revenue to whole cents."""
    return sales_df.withColumns(
        {name: round_half_even(name) for name in ("unit_price", "revenue")}
    )


def impute_amounts(sales_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing prices, derive missing revenue, then round both to cents."""
    return (
        sales_df.transform(fill_category_prices, fill_values)
        .transform(fill_remaining_prices, fill_values)
        .transform(derive_revenue)
        .transform(round_money)
    )


def add_date_columns(sales_df: DataFrame) -> DataFrame:
    """Drop undated rows, parse ``date`` if it is a string, and add ``month`` and ``year_month``."""
    return _derive_date_columns(sales_df.filter(_has_date(sales_df)))


def _has_date(sales_df: DataFrame) -> Column:
    """Return a predicate that validates ``date`` and is true where it is not null.

    As a filter, it runs once per row regardless of which of the three date columns a query uses.
    """
    is_parsed = isinstance(sales_df.schema["date"].dataType, DateType)
    return isnotnull("date" if is_parsed else parse_date("date"))


def _derive_date_columns(sales_df: DataFrame) -> DataFrame:
    month = to_month_key("date")
    return sales_df.withColumns(
        {"date": try_to_date("date"), "month": month, "year_month": month}
    )


def drop_missing_keys(sales_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``order_id`` or ``date``."""
    return sales_df.filter(all_not_null("order_id", "date"))


def clean_sales_without_imputation(raw_df: DataFrame) -> DataFrame:
    """Return the rows of `clean_sales` without the three columns that need imputation."""
    valid_df = _parse_dates_and_drop_missing_keys(
        require_columns(raw_df, SALES_COLUMNS)
    )
    return valid_df.drop("product_name", "unit_price", "revenue")


def priced_sales(raw_df: DataFrame, fill_values: FillValues | None = None) -> DataFrame:
    """Return the rows of `clean_sales` without ``product_name``."""
    return _clean_except_names(
        raw_df, fill_values or FillValues(raw_df, names=False)
    ).drop("product_name")


def clean_sales(raw_df: DataFrame, fill_values: FillValues | None = None) -> DataFrame:
    """Clean raw sales, computing the fill values from ``raw_df`` if none are provided."""
    fill_values = fill_values or FillValues(raw_df)
    return fill_product_names(_clean_except_names(raw_df, fill_values), fill_values)


def _clean_except_names(raw_df: DataFrame, fill_values: FillValues) -> DataFrame:
    # Given fixed fill values, each row is imputed independently, so it is safe to filter first.
    return impute_amounts(
        _parse_dates_and_drop_missing_keys(validate_sales(raw_df)), fill_values
    )


def _parse_dates_and_drop_missing_keys(sales_df: DataFrame) -> DataFrame:
    """Combine `add_date_columns` and `drop_missing_keys`, validating dates on dropped rows too."""
    # Spark may reorder two filters, but it preserves the evaluation order of a conditional.
    return _derive_date_columns(
        sales_df.filter(when(_has_date(sales_df), all_not_null("order_id")))
    )
