"""Sales analysis jobs that run against the warehouse in a data directory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports.regions import regional_orders
from tallyhouse.sales import baskets, cohorts, products, revenue
from tallyhouse.workspace import Workspace


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, quantity and order count by region and month, with subtotals for each and a grand total."""
    return revenue.revenue_cube(regional_orders(Workspace(spark, data_dir).tables))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per region with prior-month, prior-year and year-to-date figures."""
    return revenue.monthly_growth(regional_orders(Workspace(spark, data_dir).tables))


def top_products_by_region(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Report the top products by revenue in each region."""
    return products.best_sellers(Workspace(spark, data_dir).tables, top)


def product_margin_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's revenue, gross margin and ABC class by share of total revenue."""
    return products.margin_classes(Workspace(spark, data_dir).tables)


def price_outlier_lines(
    spark: SparkSession, data_dir: str, factor: int = 3
) -> DataFrame:
    """Find loaded order lines priced far from the product's median. Validation only checks the sign of a price."""
    return products.mispriced_lines(Workspace(spark, data_dir).tables, factor)


def reseller_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly reseller retention, with cohorts defined by first order month."""
    return cohorts.cohort_retention(Workspace(spark, data_dir).tables["orders"])


def products_ordered_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products that appear in the same orders, with their lift."""
    return baskets.product_pairs(Workspace(spark, data_dir).tables, min_orders)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_orders: int = 20,
    min_share: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find sets of two or more products that are frequently ordered together and could be offered as bundles."""
    return baskets.product_bundles(
        Workspace(spark, data_dir).tables, min_orders, min_share
    )
