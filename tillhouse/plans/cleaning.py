"""Clean raw string exports into typed, deduplicated tables.

Every table goes through the same three steps, in this order:

1. Drop rows with missing required values. This checks the raw strings, so a row with an empty
   price is dropped, while one with an unparseable price is kept with a null.
2. Parse values to their target types, so that item numbers ``1`` and ``01`` become the same key.
3. Deduplicate by key, keeping the first row in export order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, lit

from tillhouse.functions import cells
from tillhouse.operators.dedup import keep_first, keep_first_stored
from tillhouse.operators.joins import left_join_skewed
from tillhouse.schemas import CLEAN_TABLES, EXPORT_COLUMNS, ITEM_KEY, SOURCE_ROW_COLUMN
from tillhouse.session import run_in_parallel
from tillhouse.sources.exports import require_columns

TRANSLATION_TABLE = "product_category_translation"

# Parser for each data type in the clean layer; string columns are left unchanged.
PARSERS = {
    "bigint": cells.to_integer,
    "double": cells.to_amount,
    "timestamp_ntz": cells.to_time,
}


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one export. The output schema is defined in ``CLEAN_TABLES``."""

    table: str
    key: tuple[str, ...]
    filled: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    finish: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        """The export columns included in the clean table, mapped to their target types."""
        export_cols = EXPORT_COLUMNS[self.table]
        return {
            name: dtype
            for name, dtype in CLEAN_TABLES[self.table].items()
            if name in export_cols
        }

    def requirements(self) -> dict[str, Column]:
        """Return the validation condition for each required raw column, in export column order."""
        conditions = {name: cells.is_non_empty(col(name)) for name in self.filled}
        conditions |= {name: col(name).isNotNull() for name in self.not_null}
        return {
            name: conditions[name]
            for name in EXPORT_COLUMNS[self.table]
            if name in conditions
        }

    def is_complete(self) -> Column:
        """Return a predicate that is true when a raw row has all its required values."""
        return reduce(and_, self.requirements().values())

    def value(self, name: str, time_formats: Sequence[str] = ()) -> Column:
        """Return a raw column's cleaned value. See ``cells.to_time`` for extra ``time_formats``."""
        parsers = {
            **PARSERS,
            "timestamp_ntz": partial(cells.to_time, formats=time_formats),
        }
        value = col(name)
        for transform in (parsers.get(self.columns[name]), self.finish.get(name)):
            value = transform(value) if transform else value
        return value


def _default_to_one(installments: Column) -> Column:
    return coalesce(installments, lit(1))


CLEANING_RULES = {
    rules.table: rules
    for rules in (
        CleaningRules("orders", key=("order_id",), filled=("order_id", "customer_id")),
        CleaningRules(
            "order_items",
            key=ITEM_KEY,
            filled=("order_id", "price", "freight_value"),
            not_null=("order_item_id",),
        ),
        CleaningRules(
            "order_payments",
            key=("order_id", "payment_sequential"),
            filled=("order_id", "payment_value"),
            finish={"payment_installments": _default_to_one},
        ),
        CleaningRules(
            "order_reviews", key=("review_id",), filled=("review_id", "order_id")
        ),
        CleaningRules(
            "customers",
            key=("customer_id",),
            filled=("customer_id",),
            finish={"customer_city": cells.to_city, "customer_state": cells.to_state},
        ),
        CleaningRules(
            "sellers",
            key=("seller_id",),
            filled=("seller_id",),
            finish={"seller_city": cells.to_city, "seller_state": cells.to_state},
        ),
        CleaningRules("products", key=("product_id",), filled=("product_id",)),
    )
}

# The columns that cleaning reads from each raw table. All other export columns are optional.
REQUIRED_COLUMNS = {
    table: tuple(rules.columns) for table, rules in CLEANING_RULES.items()
} | {TRANSLATION_TABLE: EXPORT_COLUMNS[TRANSLATION_TABLE]}


def parse_complete_rows(
    raw: DataFrame, table: str, *passthrough_cols: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse an export's complete rows, keeping ``source_row`` and any ``passthrough_cols``."""
    rules = CLEANING_RULES[table]
    require_columns(
        f"raw.{table}",
        raw.columns,
        [SOURCE_ROW_COLUMN, *rules.columns, *passthrough_cols],
    )
    parsed_cols = [
        rules.value(name, time_formats).alias(name) for name in rules.columns
    ]
    return raw.filter(rules.is_complete()).select(
        *parsed_cols, *passthrough_cols, SOURCE_ROW_COLUMN
    )


def first_row_priority() -> Column:
    """Return the merge priority for duplicate keys; the first exported row ranks highest."""
    return bitwise_not(SOURCE_ROW_COLUMN)


def get_first_row_per_key(
    raw: DataFrame, table: str, time_formats: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Return the first complete row per key, parsed, with its ``source_row``. Supports streaming.

    A ``stored`` export is scanned eagerly for duplicate keys, so only those rows are shuffled.
    """
    deduplicate = keep_first_stored if stored else keep_first
    return deduplicate(
        parse_complete_rows(raw, table, time_formats=time_formats),
        CLEANING_RULES[table].key,
        SOURCE_ROW_COLUMN,
    )


def clean_export(
    raw: DataFrame, table: str, time_formats: Sequence[str] = (), stored: bool = False
) -> DataFrame:
    """Clean a single export. Product categories are not translated at this stage."""
    return get_first_row_per_key(raw, table, time_formats, stored).drop(
        SOURCE_ROW_COLUMN
    )


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name and, if available, its source row as ``translation_row``.

    The translation table is joined without cleaning: a category listed twice duplicates its
    products, and a null category matches a null join key.
    """
    require_columns(
        f"raw.{TRANSLATION_TABLE}",
        translation.columns,
        EXPORT_COLUMNS[TRANSLATION_TABLE],
    )
    lineage_cols = (
        [SOURCE_ROW_COLUMN] if SOURCE_ROW_COLUMN in translation.columns else []
    )
    lookup = translation.select(*EXPORT_COLUMNS[TRANSLATION_TABLE], *lineage_cols)
    lookup = lookup.withColumnRenamed(SOURCE_ROW_COLUMN, "translation_row")
    return left_join_skewed(products, lookup, "product_category_name")


def clean_table(
    raw: Mapping[str, DataFrame],
    table: str,
    time_formats: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Build one clean-layer table from the raw tables it depends on."""
    cleaned = clean_export(raw[table], table, time_formats, stored)
    if table == "products":
        return translate_categories(cleaned, raw[TRANSLATION_TABLE]).select(
            *CLEAN_TABLES[table]
        )
    return cleaned


def build_clean_layer(
    raw: Mapping[str, DataFrame], time_formats: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the seven clean tables from the eight stored raw tables."""
    build_table = partial(clean_table, raw, time_formats=time_formats, stored=True)
    return run_in_parallel(raw["orders"].sparkSession, build_table, CLEAN_TABLES)
