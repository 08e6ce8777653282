"""Statistics as aggregate expressions, guarded against degenerate input.

``corr`` raises on a constant column under ANSI mode, so correlations are
built from central moments over complete pairs and return null when fewer
than ``min_pairs`` pairs exist or either side is constant.

Exact quantiles use the R type-7 rule (linear interpolation, ``h = (n-1)p``).
Counting passes narrow the range of each order statistic until one value is left,
so no task holds the values of a group, even of one with a third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driverlens.session import materialize


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def paired(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Both sides restricted to rows where both are non-null."""
    x, y = _c(x), _c(y)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x), F.when(both, y)


def pair_count(x: Column | str, y: Column | str) -> Column:
    px, _ = paired(x, y)
    return F.count(px)


def varies(x: Column) -> Column:
    """Whether a column has two different values; a variance merged from partitions can't tell, as it is rounded."""
    return F.min(x) < F.max(x)


def guarded_corr(x: Column | str, y: Column | str, min_pairs: int = 2) -> Column:
    """Pearson correlation over complete pairs; null if too few pairs or a side is constant."""
    px, py = paired(x, y)
    vx, vy = F.var_pop(px), F.var_pop(py)
    r = F.covar_pop(px, py) / F.sqrt(vx * vy)
    return F.when((F.count(px) >= min_pairs) & varies(px) & varies(py), r)


def guarded_slope(y: Column | str, x: Column | str, min_pairs: int = 2) -> Column:
    """Least-squares slope of ``y`` on ``x``; null if too few pairs or ``x`` is constant."""
    px, py = paired(x, y)
    vx = F.var_pop(px)
    return F.when((F.count(px) >= min_pairs) & varies(px), F.covar_pop(px, py) / vx)


def guarded_intercept(y: Column | str, x: Column | str, min_pairs: int = 2) -> Column:
    px, py = paired(x, y)
    return F.avg(py) - guarded_slope(y, x, min_pairs) * F.avg(px)


SKETCH_ACCURACY = 10000
#: Into how many buckets a counting pass splits a range of values.
BUCKETS = 1024


def _bucket(v: Column, lo: Column, hi: Column) -> Column:
    """Where a value lies in its range; both ends have buckets of their own, so that every pass narrows the range."""
    within = F.floor((v - lo) / (hi - lo) * BUCKETS)
    return F.when(v == lo, -1).when(v == hi, BUCKETS).otherwise(F.least(F.greatest(within, F.lit(0)), F.lit(BUCKETS - 1)))


def _ranked_values(values: DataFrame, keys: Sequence[str], sought: DataFrame) -> DataFrame:
    """``x`` for every ``rank`` (from 0) in ``sought``, which also has the ``lo`` and ``hi`` of each group.

    A pass counts the values of each range by bucket, and the bucket that holds a rank
    becomes its next range, until a range has a single value.  Only counts are
    shuffled, however many values a group has.
    """
    found, sought = [], materialize(sought.withColumn("below", F.lit(0).cast("bigint")))
    while not sought.isEmpty():
        found.append(sought.where("lo = hi").select(*keys, "rank", F.col("lo").alias("x")))
        ranges = sought.where("lo < hi").select(*keys, "lo", "hi", "below").distinct()
        inside = values.join(ranges, list(keys)).where("x between lo and hi")
        bucket = inside.groupBy(*keys, "lo", "hi", "below", _bucket(F.col("x"), F.col("lo"), F.col("hi")).alias("bucket"))
        counts = bucket.agg(F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most"))
        earlier = Window.partitionBy(*keys, "lo", "hi").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("below", F.col("below") + F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        narrowed = sought.where("lo < hi").drop("below").join(counts, [*keys, "lo", "hi"]).where("rank >= below and rank < below + n")
        sought = materialize(narrowed.select(*keys, "rank", F.col("least").alias("lo"), F.col("most").alias("hi"), "below"))
    return reduce(DataFrame.union, found) if found else values.select(*keys, F.lit(0).cast("bigint").alias("rank"), "x").limit(0)


def exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], out: str = "quantiles"
) -> DataFrame:
    """Type-7 quantiles of ``value`` per group, as an array column ``out`` (with ``n``).

    Nulls (and NaN) are ignored; groups without values, or with a null key, are absent.
    """
    if not groups:
        whole = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs, out)
        return whole.drop("_all")
    keys = [f"_g{i}" for i in range(len(groups))]
    values = df.select(*(F.col(g).alias(k) for g, k in zip(groups, keys, strict=True)), F.col(value).cast("double").alias("x"))
    values = materialize(values.where("x is not null and not isnan(x)"))
    sizes = materialize(values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")))
    h = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ranks = F.array_distinct(F.flatten(F.array(*(F.array(F.floor(x), F.ceil(x)) for x in h))))
    found = _ranked_values(values, keys, sizes.select(*keys, "lo", "hi", F.explode(ranks).alias("rank")))
    found = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("rank", "x"))).alias("at"))
    lower, upper = ([F.col("at")[f(x)] for x in h] for f in (F.floor, F.ceil))
    quantiles = [a + (x - F.floor(x)) * (b - a) for x, a, b in zip(h, lower, upper, strict=True)]
    named = [F.col(k).alias(g) for g, k in zip(groups, keys, strict=True)]
    return sizes.join(found, keys).select(*named, "n", F.array(*quantiles).alias(out))


def approx_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float], out: str = "quantiles",
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Sketch-based quantiles (rank error at most ``n / accuracy``), with the exact ``n``."""
    v = F.col(value)
    return df.filter(v.isNotNull()).groupBy(*groups).agg(
        F.count(v).alias("n"), F.percentile_approx(v, [float(p) for p in probs], accuracy).alias(out)
    )
