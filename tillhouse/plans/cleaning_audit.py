"""Audit data lost in cleaning: rejected rows, unparseable values and conflicting duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from tillhouse.functions.cells import is_non_empty
from tillhouse.operators.joins import join_salted, salt_bitmask
from tillhouse.operators.reshape import explode_structs, named_struct
from tillhouse.plans.cleaning import PARSERS, CLEANING_RULES
from tillhouse.schemas import SOURCE_ROW_COLUMN

REJECT_COLUMNS = (
    "table_name",
    SOURCE_ROW_COLUMN,
    "reason",
    "column_name",
    "kept_source_row",
)

_EXPECTED_TYPE_LABELS = {
    "bigint": "integer",
    "double": "number",
    "timestamp_ntz": "time",
}


def find_rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Return the rows that cleaning drops, with ``REJECT_COLUMNS`` followed by the raw columns.

    A ``missing`` row reports its first missing required column; a ``duplicate`` reports the source
    row that was kept.
    """
    rules = CLEANING_RULES[table]
    missing_col_names = [
        when(~is_valid, name) for name, is_valid in rules.requirements().items()
    ]
    incomplete = raw.filter(~rules.is_complete()).withColumns(
        {"reason": lit("missing"), "column_name": coalesce(*missing_col_names)}
    )

    key_cols = {f"_key_{name}": rules.value(name) for name in rules.key}
    complete = raw.filter(rules.is_complete()).withColumns(key_cols)
    duplicate_keys = (
        complete.groupBy(*key_cols)
        .agg(
            F.min(SOURCE_ROW_COLUMN).alias("kept_source_row"),
            count("*").alias("n"),
            salt_bitmask(SOURCE_ROW_COLUMN),
        )
        .filter(col("n") > 1)
    )
    duplicates = (
        join_salted(complete, duplicate_keys, list(key_cols), SOURCE_ROW_COLUMN)
        .filter(col(SOURCE_ROW_COLUMN) != col("kept_source_row"))
        .withColumn("reason", lit("duplicate"))
    )
    return (
        incomplete.unionByName(duplicates, allowMissingColumns=True)
        .withColumn("table_name", lit(f"raw.{table}"))
        .select(
            *REJECT_COLUMNS,
            *(name for name in raw.columns if name != SOURCE_ROW_COLUMN),
        )
    )


def get_typed_columns(table: str) -> dict[str, str]:
    """Return the export columns that are parsed as numbers or timestamps, with their types."""
    return {
        name: dtype
        for name, dtype in CLEANING_RULES[table].columns.items()
        if dtype in PARSERS
    }


def find_unparseable_values(raw: DataFrame, table: str) -> DataFrame:
    """Return one row per non-empty value that fails to parse, including those in rejected rows."""
    parse_errors = [
        when(
            is_non_empty(col(name)) & PARSERS[dtype](col(name)).isNull(),
            named_struct(
                column_name=name,
                expected=_EXPECTED_TYPE_LABELS[dtype],
                raw_value=col(name),
            ),
        )
        for name, dtype in get_typed_columns(table).items()
    ]
    exploded = raw.select(
        lit(f"raw.{table}").alias("table_name"),
        SOURCE_ROW_COLUMN,
        explode_structs(parse_errors),
    )
    return exploded.filter(col("column_name").isNotNull())


def find_conflicting_duplicates(raw: DataFrame, table: str) -> DataFrame:
    """Return one row per key whose complete rows have conflicting raw values, listing the columns.

    Exact duplicates are aggregated into one version before the first shuffle.
    """
    rules = CLEANING_RULES[table]
    value_cols = sorted(
        name for name in raw.columns if name not in (SOURCE_ROW_COLUMN, *rules.key)
    )
    versions = (
        raw.filter(rules.is_complete())
        .groupBy(*(rules.value(name).alias(name) for name in rules.key), *value_cols)
        .agg(
            F.min(SOURCE_ROW_COLUMN).alias(SOURCE_ROW_COLUMN),
            count("*").alias("n_rows"),
        )
    )
    differing_col_names = [
        when(_has_multiple_values(name), name) for name in value_cols
    ]
    return (
        versions.groupBy(*rules.key)
        .agg(
            lit(f"raw.{table}").alias("table_name"),
            F.min(SOURCE_ROW_COLUMN).alias("kept_source_row"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            concat_ws(",", *differing_col_names).alias("differing_columns"),
        )
        .filter(col("n_versions") > 1)
        .drop(*rules.key)
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
