"""Query the clean tables, star schema and audits from a folder of exports or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.reshape import union_all
from tillhouse.plans import cleaning_audit, fact
from tillhouse.plans.layers import Tables, open_layers
from tillhouse.schemas import CLEAN_TABLES
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import create_scratch_folder, write_table


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first row per customer id, with city and state normalized."""
    return open_layers(spark, folder).clean["customers"]


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first row per seller id, with city and state normalized."""
    return open_layers(spark, folder).clean["sellers"]


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first row per product, with typed measurements and its English category names."""
    return open_layers(spark, folder).clean["products"]


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first row with a customer id for each order, with timestamps parsed."""
    return open_layers(spark, folder).clean["orders"]


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first complete row per order and item number, with typed columns."""
    return open_layers(spark, folder).clean["order_items"]


def clean_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first complete row per order and payment number. Instalments default to 1."""
    return open_layers(spark, folder).clean["order_payments"]


def clean_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first row per review id, with typed columns and no free text."""
    return open_layers(spark, folder).clean["order_reviews"]


def cleaning_rejects(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the rows rejected by cleaning to ``target/quarantine`` and return the reasons."""
    raw = open_layers(spark, folder).raw
    target = target or create_scratch_folder(spark, "quarantine")

    def quarantine_rejects(table: str) -> DataFrame:
        rejected = cleaning_audit.find_rejected_rows(raw[table], table)
        quarantined = write_table(rejected, target, f"quarantine/{table}")
        return quarantined.select(*cleaning_audit.REJECT_COLUMNS)

    return union_all(run_in_parallel(spark, quarantine_rejects, CLEAN_TABLES).values())


def unreadable_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unparseable values that cleaning replaces with nulls or defaults."""
    typed_tables = [
        table for table in CLEAN_TABLES if cleaning_audit.get_typed_columns(table)
    ]
    raw = open_layers(spark, folder).raw.together(typed_tables)
    return union_all(
        cleaning_audit.find_unparseable_values(df, table) for table, df in raw.items()
    )


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys whose duplicate rows conflict, so that deduplication loses information."""
    raw = open_layers(spark, folder).raw.together(CLEAN_TABLES)
    return union_all(
        cleaning_audit.find_conflicting_duplicates(raw[table], table) for table in raw
    )


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension of purchase dates, in ascending order."""
    return open_layers(spark, folder).dwh["dim_date"].orderBy("date_id")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension: each customer id with its buyer and location."""
    return open_layers(spark, folder).dwh["dim_customer"]


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension, with both category names, weight and package volume."""
    return open_layers(spark, folder).dwh["dim_product"]


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seller dimension: each seller with its location."""
    return open_layers(spark, folder).dwh["dim_seller"]


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order dimension with delivery duration and delay. Orders repeat per review."""
    return open_layers(spark, folder).dwh["dim_order"]


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item sold with its allocated payment, status flags and payment method."""
    return open_layers(spark, folder).dwh["fact_sales"]


def order_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's total paid and the method and instalments of its largest payment."""
    return fact.summarize_payments(open_layers(spark, folder).clean["order_payments"])


def fact_dropped_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clean items excluded from the sales fact, with the reason for each."""
    return fact.find_dropped_items(_load_fact_inputs(spark, folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amounts billed, paid and allocated to fact rows for each order."""
    return fact.reconcile_payments(_load_fact_inputs(spark, folder))


def _load_fact_inputs(spark: SparkSession, folder: str) -> Tables:
    return open_layers(spark, folder).untranslated.together(fact.FACT_INPUTS)
