"""URL filters as of fetch time: join captures with dated filter lists.

A filter list says when a pattern was added and when it was removed.  Its
entries become intervals of validity, and every capture is judged by the
entries that were in force when it was fetched, so a later change to a list
never rewrites what an earlier crawl was allowed to keep.

A pattern is a host, which also covers the hosts below it, or a host with a
folder below which it holds: ``example.com`` or ``example.com/ads/``.  The
case of letters counts in folders, but not in hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"


def url_host(url: Column) -> Column:
    """Lower-case host without a final dot; null where there is none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(".")), F.lit(""))


def pattern_keys(url: Column) -> Column:
    """All patterns that cover a URL: each host above it, alone and with each folder of its path."""
    labels = F.split(url_host(url), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.split(F.regexp_extract(url, _PATH, 1), "/")
    folders = F.transform(F.sequence(F.lit(1), F.greatest(F.size(steps) - 1, F.lit(1))), lambda i: F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/")))
    below = F.flatten(F.transform(hosts, lambda h: F.transform(folders, lambda f: F.concat(h, f))))
    return F.array_distinct(F.concat(hosts, below))


def _lower_host(pattern: Column) -> Column:
    host = F.substring_index(pattern, "/", 1)
    return F.concat(F.lower(host), F.substring(pattern, F.length(host) + 1, F.length(pattern)))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which each pattern of a list was in force: ``valid_from`` up to ``valid_to``.

    ``entries`` has ``list``, ``pattern``, ``changed_at`` and ``action``
    (``add`` or ``remove``).  Of changes at the same time a removal counts.
    An interval without end has a null ``valid_to``.  Entries with a null in
    any of the columns are void.
    """
    changes = (entries.where("list is not null and pattern is not null and changed_at is not null and action in ('add', 'remove')")
               .groupBy("list", _lower_host(F.col("pattern")).alias("pattern"), "changed_at").agg(F.max("action").alias("action")))
    following = F.lead("changed_at").over(Window.partitionBy("list", "pattern").orderBy("changed_at"))
    return changes.select("list", "pattern", "action", F.col("changed_at").alias("valid_from"), following.alias("valid_to")).where("action = 'add'").drop("action")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``filter_lists``, the lists that cover each capture at its fetch time, and ``blocked``.

    Both replace input columns of the same name.  A capture with no fetch
    time, no URL or no host is covered by no list.  Equal captures are judged
    once, however many there are.
    """
    captures = captures.drop("filter_lists", "blocked")
    visits = captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).where("_url is not null and _at is not null").distinct()
    keyed = visits.withColumn("pattern", F.explode(pattern_keys(F.col("_url"))))
    in_force = (F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    found = (keyed.join(validity(entries), "pattern").where(in_force)
             .groupBy("_url", "_at").agg(F.array_sort(F.collect_set("list")).alias("filter_lists")))
    judged = captures.join(found, (captures[url] == F.col("_url")) & (captures[fetched_at] == F.col("_at")), "left").drop("_url", "_at")
    return judged.withColumn("filter_lists", F.coalesce("filter_lists", F.expr("cast(array() as array<string>)"))).withColumn("blocked", F.size("filter_lists") > 0)
