"""Helpers for applying Python functions to text columns in slices of bounded size.

Spark sizes its Arrow batches for narrow rows. Text processing needs several times the memory of its
input, so batches are split further by byte size. A text larger than that size gets its own slice.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.session import add_package_to_worker_path

SLICE_BYTES = 2 * 2**20

TextFunction = Callable[[Column | str], Column]


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the id and text columns, aliased as ``doc_id`` and ``text``."""
    return df.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], object],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> TextFunction:
    """Create a UDF from ``func``, which returns one value per text in an Arrow array.

    ``func`` may return an Arrow array, a numpy array or a list. It never receives null texts.
    """
    add_package_to_worker_path(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                values = func(texts[row_slice].cast(pa.string()))
                yield (
                    values
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    text_udf = arrow_udf(process_texts, result_type)
    return lambda column: text_udf(sanitize_text(column))


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields dicts of columns or lists of row tuples."""
    add_package_to_worker_path(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            if isinstance(result, dict):
                yield pa.RecordBatch.from_pydict(result, arrow_schema)
            elif result:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(result, pa.struct(arrow_schema))
                )

    return df.mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict | list],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of ``df`` to any number of rows. ``func`` never receives a null ``text``."""
    return map_batches(
        df.withColumn("text", sanitize_text("text")),
        lambda batches: map(func, split_batches(batches, slice_bytes)),
        schema,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``slice_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], slice_bytes):
            yield batch[row_slice]


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield consecutive, non-empty slices that cover ``texts``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = np.flatnonzero(
        np.diff(end_offsets // slice_bytes, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*boundaries, len(texts)]):
        yield slice(start, stop)
        # Arrow's pool would retain freed memory, leaving it unavailable to numpy and the next operator.
        pa.default_memory_pool().release_unused()


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
