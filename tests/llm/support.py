"""Test data and helpers for the corpus tests. All texts are synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally. Input columns with these names must be preserved.
CONFLICTING_COLUMNS = "row key found score matches recipe fingerprint text_hash label host paths ids".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Two  words",
    "It's 12,345.6 — don't  ask!\n\n  Naïve CAFÉ İstanbul ΟΔΟΣ straße 😀👍🏽 漢字 مرحبا\u00a0\u2003end ",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|>x",
    "e\u0301 J\u030c \x00\x1c\x85\ufeff ×÷ \ua7ce1",
]


def random_text(
    random: Random, n_words: int, syllables: str = "ka lo mi ter an su ve rin"
) -> str:
    """Generate a text of ``n_words`` random words, each with one to four syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(random.choices(parts, k=random.randint(1, 4))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a literal column for each conflicting name."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
