"""Conform a DataFrame to a declared table layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdmforge.schemas import columns


def conform(df: DataFrame, layout: str, values: Mapping[str, Column | str | int] | None = None,
            fill_from_df: bool = True) -> DataFrame:
    """One ``select`` producing exactly ``layout``'s columns, in order and cast to their types.

    ``values`` gives an expression (or constant) per output column; columns not given are taken
    from ``df`` by name when present (unless ``fill_from_df`` is False), else filled with a
    typed NULL.
    """
    values = values or {}
    out = []
    for name, typ in columns(layout):
        if name in values:
            v = values[name]
            expr = v if isinstance(v, Column) else F.lit(v)
        elif fill_from_df and name in df.columns:
            expr = F.col(name)
        else:
            expr = F.lit(None)
        out.append(expr.cast(typ).alias(name))
    return df.select(*out)
