"""Row selection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a condition computed from expensive expressions, evaluating them once.

    A plain ``filter`` is pushed below the projections that define its inputs,
    and each reference to an expensive column (a tokenised line, say) is then
    re-evaluated inside the predicate.  A generator evaluates its input once per
    row and is not pushed through, so the condition is carried as a one-element
    (or null) array and the rows are kept after the generator.
    """
    keep = F.explode_outer(F.when(condition, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", keep).filter(F.col("_keep")).drop("_keep")
