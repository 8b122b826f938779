"""Preview raw exports and infer their column types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tillhouse.functions import cells
from tillhouse.operators.reshape import aggregate_to_rows, named_struct
from tillhouse.schemas import SOURCE_ROW_COLUMN

_PARSERS = {
    "integer": cells.to_integer,
    "double": cells.to_number,
    "text": cells.null_if_missing,
}


def preview(raw_df: DataFrame, n_records: int = 5) -> DataFrame:
    """Return the first records in source order, with the total row count as ``n_rows``."""
    n_rows = raw_df.agg(count("*")).scalar()
    return (
        raw_df.orderBy(SOURCE_ROW_COLUMN).limit(n_records).withColumn("n_rows", n_rows)
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Infer the type of each string column and count its null, numeric and other values.

    A column is ``integer`` only if no value is missing, and ``text`` if any value is non-numeric.
    """

    def profile_column(name: str) -> Column:
        column = col(name)
        n_non_null = count(cells.null_if_missing(column))
        n_numeric = count_if(cells.is_number(column))
        return named_struct(
            column_name=name,
            n_null=count("*") - n_non_null,
            n_numeric=n_numeric,
            n_other=n_non_null - n_numeric,
            n_digits=count_if(cells.is_integer(column)),
        )

    n_rows = col("n_null") + col("n_numeric") + col("n_other")
    inferred_type = (
        when((col("n_other") > 0) | (n_rows == 0), "text")
        .when(col("n_digits") == n_rows, "integer")
        .otherwise("double")
    )
    string_columns = [
        name for name, data_type in raw_df.dtypes if data_type == "string"
    ]
    return aggregate_to_rows(raw_df, map(profile_column, string_columns)).select(
        "column_name",
        inferred_type.alias("inferred_type"),
        "n_null",
        "n_numeric",
        "n_other",
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast each string column to its inferred type. Timestamps remain strings."""
    column_types = infer_types(raw_df).select("column_name", "inferred_type").collect()
    return raw_df.withColumns(
        {name: _PARSERS[dtype](col(name)) for name, dtype in column_types}
    )
