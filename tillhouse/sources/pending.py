"""Write-ahead staging of a job's pending work, so that the next run can recover after a crash."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.reshape import empty_dataframe
from tillhouse.schemas import to_ddl
from tillhouse.sources import files


@dataclass(frozen=True)
class PendingRows:
    """Rows staged atomically in ``folder``.

    A flag file acts as the commit marker: the rows are valid only while it is non-empty, and are
    modified only while it is empty.
    """

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]

    def keep(self, df: DataFrame) -> None:
        """Stage and commit ``df``, replacing any previously staged rows."""
        self._store(df)
        files.write_bytes(self.spark, f"{self.folder}/flag", b"pending")

    def exists(self) -> bool:
        """Return whether rows have been committed and not yet cleared."""
        flag_path = f"{self.folder}/flag"
        return (
            files.exists(self.spark, flag_path)
            and files.get_size_bytes(self.spark, flag_path) > 0
        )

    def read(self) -> DataFrame:
        """Read the staged rows, which must exist."""
        path = files.escape_glob(f"{self.folder}/rows")
        return self.spark.read.schema(to_ddl(self.columns)).parquet(path)

    def clear(self) -> None:
        """Mark the work as complete and free the storage used by the staged rows."""
        self._store(empty_dataframe(self.spark, self.columns))

    def _store(self, df: DataFrame) -> None:
        files.write_bytes(self.spark, f"{self.folder}/flag", b"")
        writer = df.select(*self.columns).write
        writer.parquet(
            f"{self.folder}/rows", mode="overwrite", compression=files.PARQUET_CODEC
        )
