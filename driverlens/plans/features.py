"""Feature engineering, standardisation and train/test labelling.

Derived drivers are computed on the per-date sequence (one row per month,
taking the alphabetically first region's drivers), which the calendar bounds,
then broadcast back to every region's rows of that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driverlens.catalog import FEATURES, TARGET
from driverlens.functions.calendar import cyclic, months_since_origin_expr
from driverlens.operators.latest import keep_first
from driverlens.operators.stats import varies
from driverlens.operators.windows import (
    growth_expr,
    oscillation_expr,
    rolling_mean_expr,
    running_total_expr,
)

KEY = ["year", "month", "region"]
DRIVERS = ["co2_ppm", "ch4_ppb", "n2o_ppb", "solar_W_m2", "aerosol_AOD"]
FEATURE_TABLE_COLUMNS = [
    "year", "month", "region", "date", "temp_anomaly_C", "co2_ppm", "ch4_ppb", "n2o_ppb",
    "solar_W_m2", "aerosol_AOD", "co2_emissions_Gt", "land_use_Gt", "volcanic_flag",
    "months_since_1960", "co2_growth", "ch4_growth", "n2o_growth", "co2_ppm_ma12",
    "ch4_ppb_ma12", "solar_W_m2_ma12", "aerosol_AOD_ma12", "cum_aerosol", "enso_proxy",
    "co2_x_solar", "month_sin", "month_cos",
]
# Centres of the CO2 x irradiance interaction term.
CO2_CENTRE, SOLAR_CENTRE = 315.0, 1361.0
SPLIT_SEED = 42
TEST_PERCENT = 30
TRAIN_PERCENT = 70


def derived_columns(keys: list[str], order: list[str]) -> dict[str, Column]:
    """The 11 features that follow from a sequence of months, for each series in ``keys``."""
    origin = F.min("year").over(Window.partitionBy(*keys))
    return {
        "months_since_1960": months_since_origin_expr("year", "month", origin),
        "co2_growth": growth_expr("co2_ppm", keys, order),
        "ch4_growth": growth_expr("ch4_ppb", keys, order),
        "n2o_growth": growth_expr("n2o_ppb", keys, order),
        "co2_ppm_ma12": rolling_mean_expr("co2_ppm", keys, order),
        "ch4_ppb_ma12": rolling_mean_expr("ch4_ppb", keys, order),
        "solar_W_m2_ma12": rolling_mean_expr("solar_W_m2", keys, order),
        "aerosol_AOD_ma12": rolling_mean_expr("aerosol_AOD", keys, order),
        "cum_aerosol": running_total_expr("aerosol_AOD", keys, order, divisor=100),
        "enso_proxy": oscillation_expr(keys, order),
        "co2_x_solar": (F.col("co2_ppm") - F.lit(CO2_CENTRE)) * (F.col("solar_W_m2") - F.lit(SOLAR_CENTRE)),
    }


def per_date_features(prepared: DataFrame) -> DataFrame:
    """The date-level derived features on the per-date sequence."""
    seq = keep_first(prepared, ["date"], ["region"], ["year", "month", *DRIVERS])
    return seq.select("date", *(column.alias(name) for name, column in derived_columns([], ["date"]).items()))


def engineer_features(prepared: DataFrame) -> DataFrame:
    """The feature table: prepared panel plus 13 derived columns, complete rows only.

    Rows dropped at the end still fed the windows.
    """
    per_date = per_date_features(prepared)
    sin, cos = cyclic("month")
    table = (
        prepared.join(F.broadcast(per_date), "date", "left")
        .withColumn("month_sin", sin)
        .withColumn("month_cos", cos)
        .select(*FEATURE_TABLE_COLUMNS)
    )
    return table.na.drop(subset=[TARGET, *FEATURES])


def feature_summary(features: DataFrame, columns=None) -> DataFrame:
    """Count, mean, population sd, min and max of each feature and the target, in one pass."""
    cols = list(columns or [*FEATURES, TARGET])
    stats = features.agg(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.count(c).alias("n"),
                F.avg(c).alias("mean"),
                F.stddev_pop(c).alias("sd"),
                F.min(c).cast("double").alias("min"),
                F.max(c).cast("double").alias("max"),
            ).alias(f"_{i}")
            for i, c in enumerate(cols)
        ]
    )
    return stats.select(F.explode(F.array(*[f"_{i}" for i in range(len(cols))])).alias("s")).select("s.*")


def standardize(features: DataFrame, columns=None, fit_on: DataFrame | None = None) -> DataFrame:
    """Z-score each feature with the mean and population sd of ``fit_on`` (default: all rows).

    A constant feature becomes 0.  Means and sds are one aggregate row,
    attached as a scalar subquery per column.
    """
    cols = list(columns or FEATURES)
    moments = fit_moments(fit_on if fit_on is not None else features, cols)
    return apply_moments(features, moments)


def fit_moments(df: DataFrame, columns) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population sd (null if constant) of each column: one aggregate row, fetched once."""
    row = df.agg(*[F.struct(F.avg(c).alias("m"), F.when(varies(F.col(c)), F.stddev_pop(c)).alias("s")).alias(c) for c in columns]).first()
    return {c: (row[c]["m"], row[c]["s"]) for c in columns}


def apply_moments(df: DataFrame, moments: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    out = {}
    for c, (m, s) in moments.items():
        if m is None or s is None or not s > 0:
            out[c] = F.lit(0.0)
        else:
            out[c] = ((F.col(c) - F.lit(float(m))) / F.lit(float(s))).cast("double")
    return df.withColumns(out)


def standardize_features(features: DataFrame) -> DataFrame:
    return standardize(features).select(*KEY, "date", TARGET, *FEATURES)


def split_hash(date_col: str = "date", seed: int = SPLIT_SEED):
    """First 8 hex digits of md5('<seed>|YYYY-MM-DD') as a number."""
    text = F.concat(F.lit(f"{seed}|"), F.date_format(F.col(date_col), "yyyy-MM-dd"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def assign_split(features: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Label rows by a hash of their date, so all regions of a date share a side."""
    label = F.when(split_hash("date", seed) % 100 < test_percent, F.lit("test")).otherwise(F.lit("train"))
    return features.withColumn("split", label)


def chronological_split(features: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """The earliest ``ceil(train_percent / 100 * n)`` distinct dates are train, the rest test.

    The cut date comes from the date list alone (one row per month), found
    with a window over that bounded list, and is applied as a scalar subquery.
    """
    dates = features.select("date").distinct()
    ranked = dates.select("date", F.row_number().over(Window.orderBy("date")).alias("_pos"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    n_train = (F.col("_n") * train_percent + 99).cast("long") / 100  # exact integer ceiling
    cutoff = ranked.filter(F.col("_pos") == F.floor(n_train)).select(F.max("date")).scalar()
    label = F.when(F.col("date") <= cutoff, F.lit("train")).otherwise(F.lit("test"))
    return features.withColumn("split", label)


def split_start(labelled: DataFrame) -> DataFrame:
    """The earliest test date and the numbers of distinct test and train dates."""
    return labelled.agg(
        F.min(F.when(F.col("split") == "test", F.col("date"))).alias("test_start"),
        F.count_distinct(F.when(F.col("split") == "test", F.col("date"))).alias("test_dates"),
        F.count_distinct(F.when(F.col("split") == "train", F.col("date"))).alias("train_dates"),
    )
