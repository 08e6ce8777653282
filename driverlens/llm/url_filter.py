"""URL filters by block lists that change over time, in DataFrame functions only.

Dated list entries become validity intervals.  An as-of join then asks, for every
capture, which entries held when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_URL = r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)(?::[0-9]*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries (``entry``, ``listed``, ``dated``) into ``entry``, ``valid_from``, ``valid_to``.

    ``listed`` is true where an entry is put on the list and false where it is taken
    off; each holds until the entry's next date, and the last has no end.  If one
    date says both, the entry is listed.  Rows with a null are left out.
    """
    dated = entries.select(F.rtrim(F.lower(F.trim("entry")), F.lit("/")).alias("entry"), "listed", F.col("dated").cast("timestamp").alias("valid_from"))
    dated = dated.dropna().groupBy("entry", "valid_from").agg(F.max("listed").alias("listed"))
    following = F.lead("valid_from").over(Window.partitionBy("entry").orderBy("valid_from"))
    return dated.withColumn("valid_to", following).where("listed").drop("listed")


def list_keys(url: Column) -> Column:
    """What entries can name a URL: its host, the domains above it, and its host with each leading part of the path."""
    url = F.lower(F.trim(url))
    host, path = F.regexp_extract(url, _URL, 1), F.regexp_extract(url, _URL, 2)
    labels = F.split(host, r"\.")
    parts = F.array_remove(F.split(path, "/"), "")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    below = F.transform(parts, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.array_remove(F.array_distinct(F.concat(above, below)), "")


def match_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, and the ``entry`` that blocks with its ``listed_from``, to every row of ``captures``.

    ``captures`` has ``url`` and ``fetched_at``, ``entries`` what
    ``validity_intervals`` takes.  The longest entry in force counts.  A capture
    without URL or time, or whose URL has no host, isn't blocked.  Repeated rows are
    each answered; other columns stay, except earlier ones named like the added ones.
    """
    captures = captures.drop("blocked", "entry", "listed_from")
    asked = captures.select("url", "fetched_at").dropna().distinct()
    keys = asked.select("url", "fetched_at", F.explode(list_keys(F.col("url"))).alias("entry"))
    active = "fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)"
    hits = keys.join(validity_intervals(entries), "entry").where(active)
    best = F.max(F.struct(F.length("entry").alias("length"), "entry", F.col("valid_from").alias("listed_from"))).alias("best")
    found = captures.join(hits.groupBy("url", "fetched_at").agg(best), ["url", "fetched_at"], "left")
    return found.select(*captures.columns, F.col("best").isNotNull().alias("blocked"), "best.entry", "best.listed_from")
