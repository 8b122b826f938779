"""Prices that are unusual for their category. ``sales`` has ``product_category_name``.

Quartiles and fences are worked out in cents. There they are multiples of an eighth, which doubles
hold exactly, so a price that lies on a fence is never pushed across it by rounding.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillhouse.functions.money import from_cents, ratio, to_cents
from tillhouse.operators.joins import join_salted, merge_salt_bitmasks, salt_bitmask
from tillhouse.operators.quantiles import compute_distribution, iqr_bounds, quartiles
from tillhouse.operators.trimming import trim_outliers
from tillhouse.schemas import ITEM_KEY
from tillhouse.sources.scratch import materialize


def get_priced_items(sales: DataFrame) -> DataFrame:
    """Return the items with a non-null price, along with their ``category``."""
    category = col("product_category_name").alias("category")
    return sales.select(*ITEM_KEY, category, "item_price").dropna(subset="item_price")


def find_category_outliers(sales: DataFrame) -> DataFrame:
    """Return the items priced outside their category's IQR bounds, with the category quartiles."""
    items = _with_price_cents(materialize(get_priced_items(sales)))
    item_key = struct(*ITEM_KEY)
    distribution = compute_distribution(
        items, "cents", ["category"], also=[salt_bitmask(item_key)]
    )
    # Materialize the bounds so the planner sees how small they are and avoids shuffling the items.
    bounds = materialize(
        distribution.groupBy("category").agg(*quartiles(), merge_salt_bitmasks())
    )
    lower_bound, upper_bound = iqr_bounds(col("q1"), col("q3"))
    return (
        join_salted(items, bounds, ["category"], item_key)
        .filter(~col("cents").between(lower_bound, upper_bound))
        .select(
            *ITEM_KEY,
            "category",
            "item_price",
            from_cents(col("q1")).alias("q1"),
            from_cents(col("q3")).alias("q3"),
            when(col("cents") < lower_bound, "low").otherwise("high").alias("side"),
        )
    )


def compute_trimmed_price_ranges(sales: DataFrame) -> DataFrame:
    """Compute each category's price range after iteratively removing outliers until none remain."""
    trimmed = trim_outliers(
        _with_price_cents(get_priced_items(sales)), "category", "cents"
    )
    n_kept = F.sum("n_rows")
    total_cents = F.sum(col("value").cast("decimal(20,0)") * col("n_rows"))
    return trimmed.groupBy("category").agg(
        F.max("n_passes").alias("n_rounds"),
        (F.max("n_initial") - n_kept).alias("n_removed"),
        n_kept.alias("n_kept"),
        from_cents(F.min("value")).alias("min_price"),
        from_cents(F.max("value")).alias("max_price"),
        ratio(from_cents(total_cents), n_kept).alias("mean_price"),
    )


def _with_price_cents(items: DataFrame) -> DataFrame:
    return items.withColumn("cents", to_cents(col("item_price"))).dropna(subset="cents")
