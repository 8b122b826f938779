"""Helpers for unpivoting and unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def named_struct(**fields: object) -> Column:
    """Build a struct of named fields, treating non-Column values as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode ``structs`` into one row each, with the struct fields as columns."""
    return inline(array(*structs))


def aggregate_to_rows(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single pass over ``df``."""
    return df.agg(array(*structs).alias("records")).select(inline("records"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def empty_dataframe(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    null_cols = (
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    )
    return spark.range(1).select(*null_cols).limit(0)
