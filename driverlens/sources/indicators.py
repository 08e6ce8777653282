"""The wide yearly indicator table: one row per entity and year, many measures.

Which columns carry the year, the emissions and the land-use measure is decided
from the column names alone, so the job keeps working when the publisher adds,
drops or renames measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORLD = "World"
ENTITY_COLUMN = "country"
OUTPUT_COLUMNS = ("year", "co2_emissions_Gt", "land_use_Gt")


def _first(names: Sequence[str], test) -> str | None:
    return next((n for n in names if test(n.lower())), None)


def resolve_indicator_names(columns: Sequence[str]) -> dict[str, str | None]:
    """Map each output measure to the source column that supplies it (or None).

    Rules, on lower-cased names in table order:

    - year: the column named ``year``, else the first containing ``year``;
    - co2_emissions_Gt: the first with ``co2`` and ``emission`` but neither
      ``consumption`` nor ``coal``; else allowing ``coal``; else ``co2`` exactly;
    - land_use_Gt: the first with ``land_use`` and ``emission``; else the first
      with ``land`` and either ``use`` or ``change``.
    """
    cols = list(columns)
    year = _first(cols, lambda n: n == "year") or _first(cols, lambda n: "year" in n)
    co2 = (
        _first(cols, lambda n: "co2" in n and "emission" in n and "consumption" not in n and "coal" not in n)
        or _first(cols, lambda n: "co2" in n and "emission" in n and "consumption" not in n)
        or _first(cols, lambda n: n == "co2")
    )
    land = _first(cols, lambda n: "land_use" in n and "emission" in n) or _first(
        cols, lambda n: "land" in n and ("use" in n or "change" in n)
    )
    return {"year": year, "co2_emissions_Gt": co2, "land_use_Gt": land}


def resolve_indicator_columns(spark: SparkSession, indicators: DataFrame) -> DataFrame:
    """The name resolution as a table: ``(output_column, source_column)``."""
    mapping = resolve_indicator_names(indicators.columns)
    return spark.createDataFrame(
        [(k, v) for k, v in mapping.items()], "output_column string, source_column string"
    )


def select_indicators(indicators: DataFrame) -> DataFrame:
    """Project the resolved measures under fixed names; missing measures become null."""
    mapping = resolve_indicator_names(indicators.columns)
    if mapping["year"] is None:
        raise ValueError("indicator table has no year column")
    return indicators.select(
        F.col(ENTITY_COLUMN).alias("country"),
        F.col(mapping["year"]).cast("int").alias("year"),
        *[
            (F.col(mapping[out]) if mapping[out] else F.lit(None)).cast("double").alias(out)
            for out in OUTPUT_COLUMNS[1:]
        ],
    )


def world_indicators(indicators: DataFrame, entity: str = WORLD) -> DataFrame:
    """Yearly world emissions and land use.

    Uses the rows of the entity named exactly ``entity``; when there are none,
    the entities whose name contains it in any case, taking per year the
    alphabetically first of them.  Repeated rows are exact copies.
    """
    rows = select_indicators(indicators).filter(F.col("year").isNotNull())
    exact = F.col("country") == F.lit(entity)
    loose = F.lower("country").contains(entity.lower())
    candidates = rows.filter(loose | exact).withColumn("_rank", F.when(exact, 0).otherwise(1))
    # Exact rows win everywhere if there are any; decided by a scalar subquery.
    best_rank = candidates.select(F.min("_rank")).scalar()
    chosen = candidates.filter(F.col("_rank") == best_rank)
    measures = F.struct("country", *OUTPUT_COLUMNS[1:])
    return (
        chosen.groupBy("year")
        .agg(F.min(measures).alias("_m"))
        .select("year", *[F.col(f"_m.{c}").alias(c) for c in OUTPUT_COLUMNS[1:]])
    )


def quarantine_indicator_rows(indicators: DataFrame) -> DataFrame:
    """Entity-years unfit for the yearly join: repeated, padded names, or missing measures."""
    measures = select_indicators(indicators)
    flagged = (
        measures.groupBy("country", "year")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count("co2_emissions_Gt").alias("_co2"),
            F.count("land_use_Gt").alias("_land"),
        )
        .select(
            "country",
            "year",
            "copies",
            (F.col("copies") > 1).alias("duplicate"),
            F.col("country").rlike(r"^\s|\s$").alias("padded_name"),
            (F.col("_co2") == 0).alias("no_emissions"),
            (F.col("_land") == 0).alias("no_land_use"),
        )
    )
    return flagged.filter("duplicate OR padded_name OR no_emissions OR no_land_use")
