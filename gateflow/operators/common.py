"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Emit ``columns`` (default: all) through a one-row generator.

    Catalyst pushes filters below projections by substituting each alias with its
    expression. For wide parsing steps that would evaluate the whole parse again inside
    the filter. A filter on generated columns stays above the generator, so every row
    is parsed exactly once.
    """
    columns = columns or df.columns
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))
