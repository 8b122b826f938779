"""Reconcile gross merchandise value (GMV) between the sales report and the warehouse.

Both are built from the same exports but apply different rules, so their totals differ. The bridge
breaks the difference down by cause.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit

from tillhouse.functions.cells import to_number
from tillhouse.functions.money import weighted_sum
from tillhouse.operators.reshape import aggregate_to_rows, named_struct, union_all
from tillhouse.plans.cleaning import CLEANING_RULES
from tillhouse.plans.fact import classify_items
from tillhouse.report.wide_fact import build_weighted_items

# Bridge steps, each described by how it changes the rows of the previous step.
STEPS = (
    "rows of the sales report",
    "without repeats from joined rows",
    "with items of unknown orders",
    "without incomplete items",
    "without repeated items, in whole cents",
    "without items that the fact drops",
)


def build_gmv_bridge(
    raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per step with its row count, GMV and their changes from the previous step."""
    report_items = build_weighted_items(raw)
    raw_items = raw["order_items"].select(
        to_number(col("price")).alias("price"),
        CLEANING_RULES["order_items"].is_complete().cast("int").alias("is_complete"),
    )
    clean_items = classify_items(clean).select(
        col("item_price").alias("price"),
        col("reason").isNull().cast("int").alias("is_sold"),
    )
    unit_weight = lit(1)
    step_totals = union_all(
        [
            aggregate_to_rows(
                report_items,
                [_aggregate_step(1, col("copies")), _aggregate_step(2, unit_weight)],
            ),
            aggregate_to_rows(
                raw_items,
                [
                    _aggregate_step(3, unit_weight),
                    _aggregate_step(4, col("is_complete")),
                ],
            ),
            aggregate_to_rows(
                clean_items,
                [_aggregate_step(5, unit_weight), _aggregate_step(6, col("is_sold"))],
            ),
        ]
    )
    step_window = Window.orderBy("step")
    return step_totals.select(
        "step",
        "description",
        "n_rows",
        col("gmv").cast("double"),
        (col("n_rows") - lag("n_rows").over(step_window)).alias("rows_change"),
        (col("gmv") - lag("gmv").over(step_window)).cast("double").alias("gmv_change"),
    )


def _aggregate_step(step: int, weight: Column) -> Column:
    return named_struct(
        step=step,
        description=STEPS[step - 1],
        n_rows=coalesce(F.sum(weight), lit(0)),
        gmv=weighted_sum("price", weight),
    )
