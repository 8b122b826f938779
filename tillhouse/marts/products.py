"""Product rankings by gross merchandise value (GMV) and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
)

from tillhouse.functions.money import sum_cents, from_cents, ratio
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import find_cooccurring_pairs, find_spanning_edges
from tillhouse.operators.joins import join_on
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.scratch import materialize


def get_top_products(
    fact: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by GMV for each English category name."""
    categories = dim_product.select(
        "product_id", col("product_category_name_english").alias("category_english")
    )
    rank_window = Window.partitionBy("category_english").orderBy(
        desc("cents"), "product_id"
    )
    # Spark applies the limit in each task before the shuffle, so large categories don't cause skew.
    return (
        _aggregate_by_product(fact)
        .join(categories.distinct(), "product_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("category_english", "position", "product_id", "n_items", _gmv())
    )


def compute_sales_concentration(fact: DataFrame) -> DataFrame:
    """Rank all products by GMV and compute their cumulative GMV and cumulative share."""
    ranked = with_running_totals(
        _aggregate_by_product(fact).drop("n_items"),
        [desc("cents"), "product_id"],
        {"products": lit(1), "gmv": col("cents")},
    )
    return ranked.select(
        "product_id",
        _gmv(),
        col("running_products").alias("position"),
        from_cents(col("running_gmv")).alias("cumulative_gmv"),
        ratio(col("running_gmv"), col("total_gmv")).alias("cumulative_share"),
    )


def bought_together(fact: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift."""
    baskets = _build_baskets(fact)
    n_baskets = baskets.agg(count_distinct("group")).scalar()
    order_counts = baskets.groupBy("member").count()
    pairs = find_cooccurring_pairs(baskets).toDF("product_a", "product_b", "n_both")
    for side in ("a", "b"):
        pairs = join_on(
            pairs, order_counts.toDF(f"product_{side}", f"n_{side}"), f"product_{side}"
        )
    n_both = col("n_both").cast("double")
    n_a = col("n_a").cast("double")
    return pairs.withColumn("lift", n_both * n_baskets / (n_a * col("n_b")))


def product_families(fact: DataFrame) -> DataFrame:
    """Assign each product a family: its connected component in the ``bought_together`` graph."""
    baskets = _build_baskets(fact)
    components = materialize(connected_components(find_spanning_edges(baskets)))
    families = components.groupBy("component").agg(
        F.min("vertex").alias("family_id"), count("*").alias("family_size")
    )
    members = join_on(components, families, "component").withColumnRenamed(
        "vertex", "product_id"
    )
    return (
        baskets.select(col("member").alias("product_id"))
        .distinct()
        .join(members, "product_id", "left")
        .select(
            "product_id",
            coalesce("family_id", "product_id").alias("family_id"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )


def _aggregate_by_product(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        count("*").alias("n_items"), sum_cents("item_price").alias("cents")
    )


def _gmv() -> Column:
    return from_cents(col("cents")).alias("gmv")


def _build_baskets(fact: DataFrame) -> DataFrame:
    return materialize(
        fact.select("order_id", "product_id").distinct().toDF("group", "member")
    )
