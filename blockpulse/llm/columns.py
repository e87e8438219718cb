"""Small helpers for working beside columns that callers bring along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


def whole_id(df: DataFrame, column: str) -> Column:
    """The id column as a 64-bit number; ids of another kind are refused, as they would only fail later, inside a task."""
    kind = df.schema[column].dataType
    if not isinstance(kind, (IntegralType, NullType)):
        raise TypeError(f"ids must be whole numbers, but {column} is {kind.simpleString()}")
    return F.col(column).cast("long")


def join_summary(rows: DataFrame, summary: DataFrame, on: list[str], how: str = "inner", mark: Column | None = None) -> DataFrame:
    """Join rows with a table that was aggregated by the same columns.

    Joined by those columns alone, the summary would stay where its aggregation
    left it, and Spark can only split a frequent key between tasks if both sides
    of a join are shuffled for it.  A hash of the columns as one more key sees to
    that; the summary is the small side.  ``mark`` can be any other column computed
    from ``on``: one with few values takes less room.
    """
    key = "_".join(["key", *rows.columns, *summary.columns])  # longer than any column's name, so free
    mark = F.xxhash64(*on) if mark is None else mark
    return rows.withColumn(key, mark).join(summary.withColumn(key, mark), [key, *on], how).drop(key)
