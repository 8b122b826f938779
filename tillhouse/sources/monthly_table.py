"""A Parquet table partitioned by month, so each month can be read or overwritten independently."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, isnull, lit

from tillhouse.functions.dates import month_start
from tillhouse.operators.reshape import empty_dataframe
from tillhouse.schemas import to_ddl
from tillhouse.sources.files import PARQUET_CODEC
from tillhouse.sources.pending import PendingRows

MONTH_COLUMN = "month"

# Each month is identified by its first day, or by None for rows with a null date.
Months = Collection[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REPLACED_MONTHS_NAME = "_replaced_months"


@dataclass(frozen=True)
class MonthlyTable:
    """A table stored at ``path`` and partitioned by the month of ``day_column``."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    day_column: str

    def read(self, months: Months | None = None) -> DataFrame:
        """Read the table, scanning only the partitions for ``months`` if given."""
        df = self.spark.read.schema(
            to_ddl({**self.columns, MONTH_COLUMN: "date"})
        ).parquet(self.path)
        if months is not None:
            df = df.filter(_is_in_months(col(MONTH_COLUMN), months))
        return df.drop(MONTH_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(df).option("partitionOverwriteMode", "static").save(
            mode="overwrite"
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, leaving existing files unchanged."""
        self._writer(df, rebalance=True).save(mode="append")

    def replace_months(self, df: DataFrame, months: Months) -> None:
        """Overwrite the partitions for ``months`` with the matching rows of ``df``.

        ``df`` must not read from those partitions; use ``rewrite_months`` if it does.
        """
        df = df.filter(_is_in_months(self._month(), months))
        empty_months = set(months) - self.months_of(df)
        self._writer(df).option("partitionOverwriteMode", "dynamic").save(
            mode="overwrite"
        )
        # Dynamic overwrite skips partitions with no new rows, so clear their stale data explicitly.
        for month in empty_months:
            partition_path = f"{self.path}/{MONTH_COLUMN}={month or _NULL_PARTITION}"
            empty_dataframe(self.spark, self.columns).write.parquet(
                partition_path, mode="overwrite"
            )

    def rewrite_months(self, df: DataFrame, months: Months) -> None:
        """Like ``replace_months``, for a DataFrame derived from the partitions being overwritten.

        Overwriting a partition deletes it first, so the new rows are fully staged beforehand.
        After a crash, ``resume`` completes the overwrite from the staged rows.
        """
        months_df = self.spark.range(1, numPartitions=1).select(
            array(*map(lit, months)).cast("array<date>").alias(_REPLACED_MONTHS_NAME)
        )
        self._pending().keep(df.unionByName(months_df, allowMissingColumns=True))
        self.resume()

    def resume(self) -> None:
        """Complete any interrupted ``rewrite_months``. Call before deriving rows from the table."""
        if self._pending().exists():
            staged_df = self._pending().read()
            [(months,)] = staged_df.select(_REPLACED_MONTHS_NAME).dropna().collect()
            self.replace_months(staged_df.filter(isnull(_REPLACED_MONTHS_NAME)), months)
            self._pending().clear()

    def months_of(self, df: DataFrame) -> set[date | None]:
        """Return the distinct months in ``df``."""
        return {month for (month,) in df.select(self._month()).distinct().collect()}

    def _pending(self) -> PendingRows:
        # Readers skip this underscore-prefixed folder, and a full table overwrite deletes it.
        schema = {**self.columns, _REPLACED_MONTHS_NAME: "array<date>"}
        return PendingRows(self.spark, f"{self.path}/_pending", schema)

    def _month(self) -> Column:
        return month_start(col(self.day_column).cast("date"))

    def _writer(self, df: DataFrame, rebalance: bool = False) -> DataFrameWriter:
        """Build a Parquet writer partitioned by month.

        By default, each task writes a file per month it holds, which avoids a full table shuffle.
        Appends accumulate small files, so they are worth a ``rebalance``, which coalesces small
        months into one task and splits large ones across several.
        """
        df = df.select(*self.columns, self._month().alias(MONTH_COLUMN))
        writer = (df.hint("rebalance", MONTH_COLUMN) if rebalance else df).write.format(
            "parquet"
        )
        return writer.partitionBy(MONTH_COLUMN).options(
            path=self.path, compression=PARQUET_CODEC
        )


def _is_in_months(month_column: Column, months: Months) -> Column:
    in_months = month_column.isin([month for month in months if month])
    return in_months | month_column.isNull() if None in months else in_months
