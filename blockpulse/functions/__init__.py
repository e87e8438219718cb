"""Column expressions and small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``computed`` columns, evaluated once per row.

    Catalyst pushes a filter on a computed column below the projection that
    computes it by inlining the expression, so an expensive expression (a
    JSON parse, event framing) would run once in the filter and again in the
    projection.  Emitting the computed columns through a one-row generator
    keeps later filters above it: each expression runs once per row.
    """
    packed = F.struct(*[col.alias(name) for name, col in computed.items()])
    return df.select(*keep, F.inline(F.array(packed)))
