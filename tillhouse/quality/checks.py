"""Generic data quality checks and the issues they report.

An issue is a row of ``table_name``, ``check_name``, ``column_name``, ``bound``, ``level``,
``n_rows`` and ``detail``. A check is an aggregate expression that evaluates to an issue or null,
so all checks on a table run in a single pass.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    when,
)

from tillhouse.functions.money import percent
from tillhouse.operators.reshape import (
    aggregate_to_rows,
    explode_structs,
    named_struct,
    union_all,
)

WARN, ERROR = "warn", "error"


def run_checks(df: DataFrame, table_name: str, checks: Iterable[Column]) -> DataFrame:
    """Run ``checks`` on ``df`` and return one issue per failed check."""
    issues = aggregate_to_rows(df, checks).filter(col("check_name").isNotNull())
    return issues.select(lit(table_name).alias("table_name"), "*")


def not_empty() -> Column:
    """Report an error if the table has no rows."""
    n_rows = count("*")
    return when(
        n_rows == 0,
        _build_issue("row_count", ERROR, n_rows, lit("the table has 0 rows")),
    )


def no_null_keys(column: str) -> Column:
    """Report an error if a key column contains nulls."""
    n_null = count_if(col(column).isNull())
    detail = format_string(
        "%s is null in %d rows (%.1f%%)",
        lit(column),
        n_null,
        percent(n_null, count("*")),
    )
    return when(n_null > 0, _build_issue("null_key", ERROR, n_null, detail, column))


def at_least(column: str, minimum: float) -> Column:
    """Report a warning if any value is below ``minimum``. Nulls are ignored."""
    return _check_range(column, col(column) < minimum, "min", f"below {minimum}")


def at_most(column: str, maximum: float) -> Column:
    """Report a warning if any value is above ``maximum``. Nulls are ignored."""
    return _check_range(column, col(column) > maximum, "max", f"above {maximum}")


def min_retention(source: DataFrame, minimum_pct: int) -> Column:
    """Report a warning if a non-empty table has under ``minimum_pct`` percent of ``source`` rows."""
    n_source = source.agg(count("*")).scalar()
    n_retained = count("*")
    detail = format_string(
        "%d source rows were lost, leaving %.1f%%",
        n_source - n_retained,
        percent(n_retained, n_source),
    )
    below_threshold = (n_retained > 0) & (n_retained * 100 < n_source * minimum_pct)
    return when(
        below_threshold, _build_issue("retention", WARN, n_source - n_retained, detail)
    )


def find_orphan_keys(
    child: DataFrame, table_name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign key values with no parent row, each with its child row count.

    ``parents`` maps a column of ``child`` to the parent table keyed by that same column. Matching
    is null-safe. Child and parent keys are counted in one aggregation instead of being joined, so
    all keys share a single shuffle and hot keys are partially aggregated before it.
    """
    return _find_shared_orphan_keys({table_name: child}, parents)


def check_foreign_keys(
    child: DataFrame, table_name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one error per ``child`` column with orphan keys, counting rows, not distinct values."""
    return check_shared_foreign_keys({table_name: child}, parents)


def check_shared_foreign_keys(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Check the foreign keys of named tables with the same parents, shuffling the parents once."""
    column = col("column_name")
    n_rows = F.sum("n_rows")
    detail = format_string("%s has no match in %d rows", column, n_rows)
    return (
        _find_shared_orphan_keys(children, parents)
        .groupBy("table_name", column)
        .agg(
            _build_issue("referential_integrity", ERROR, n_rows, detail, column).alias(
                "issue"
            )
        )
        .select("table_name", "issue.*")
    )


def _find_shared_orphan_keys(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    def unpivot_keys(
        df: DataFrame, columns: Iterable[str], child_name: str | None
    ) -> DataFrame:
        return df.select(
            explode_structs(
                named_struct(
                    column_name=name,
                    key_value=col(name).cast("string"),
                    child=child_name,
                )
                for name in columns
            )
        )

    child_keys = [unpivot_keys(df, parents, name) for name, df in children.items()]
    parent_keys = [
        unpivot_keys(parent, [column], None) for column, parent in parents.items()
    ]
    child = col("child")
    counts = (
        named_struct(table_name=name, n_rows=count_if(child == name))
        for name in children
    )
    return (
        union_all([*child_keys, *parent_keys])
        .groupBy("column_name", "key_value")
        .agg(
            array(*counts).alias("counts"), bool_or(child.isNull()).alias("has_parent")
        )
        .filter(~col("has_parent"))
        .select("column_name", "key_value", inline("counts"))
        .filter(col("n_rows") > 0)
        .select("table_name", "column_name", "key_value", "n_rows")
    )


def _check_range(
    column: str, out_of_range: Column, bound: str, description: str
) -> Column:
    n_violations = count_if(out_of_range)
    detail = format_string(
        "%s in %d rows", lit(f"{column} is {description}"), n_violations
    )
    return when(
        n_violations > 0,
        _build_issue("range", WARN, n_violations, detail, column, bound),
    )


def _build_issue(
    check_name: str,
    level: str,
    n_rows: Column,
    detail: Column,
    column: Column | str = "*",
    bound: str = "none",
) -> Column:
    return named_struct(
        check_name=check_name,
        column_name=column,
        bound=bound,
        level=level,
        n_rows=n_rows,
        detail=detail,
    )
