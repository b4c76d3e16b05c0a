"""URL filters with dated lists: every capture is judged by the entries of its day.

A list's changes (an entry added or removed at a time) become validity intervals. A
capture looks up its host, every parent domain and its address, and an as-of join keeps
the entries that were active when it was fetched. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDRESS = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)(?::[0-9]+)?([^?#]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was listed: (``list``, ``entry``, ``valid_from``, ``valid_to``).

    ``changes`` has ``list``, ``entry``, ``change`` (``add`` or ``remove``) and ``changed_at``.
    An entry is valid from an addition until its next change, or for good if there is none
    (null ``valid_to``). Of changes at the same time, a removal counts last. Rows with a null
    are ignored.
    """
    in_time = Window.partitionBy("list", "entry").orderBy("changed_at", "change")
    return (changes.select("list", F.lower("entry").alias("entry"), "change", "changed_at").dropna()
            .distinct().withColumn("valid_to", F.lead("changed_at").over(in_time))
            .filter("change = 'add' and (valid_to is null or valid_to > changed_at)")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def lookup_keys(url: Column) -> Column:
    """What a URL can be listed under: its host, the host's parent domains, and its address.

    The address is the host and path without a final slash, query or fragment. A null, or a
    text that is no URL, has no keys.
    """
    host = F.lower(F.regexp_extract(url, ADDRESS, 1))
    path = F.regexp_replace(F.lower(F.regexp_extract(url, ADDRESS, 2)), "/+$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(
        F.slice(labels, at, F.size(labels)), "."))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.array(F.concat(host, path)))))


def listed_captures(captures: DataFrame, changes: DataFrame, id_column: str = "page_id",
                    url_column: str = "url", time_column: str = "fetched_at") -> DataFrame:
    """Every capture with the lists that held it when it was fetched.

    Returns (id, url, time, ``lists``, ``blocked``), one row per input row. ``lists`` is sorted;
    it is empty for captures without a time or a valid URL. Other columns are ignored.
    """
    rows = captures.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                           F.col(time_column).alias("time"))
    keys = rows.distinct().select("id", "url", "time", F.explode(lookup_keys(F.col("url"))).alias("entry"))
    active = (F.col("time") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    hits = (keys.join(validity_intervals(changes), "entry").filter(active)
            .groupBy(F.col("id").alias("hit_id"), F.col("url").alias("hit_url"),
                     F.col("time").alias("hit_time"))
            .agg(F.array_sort(F.collect_set("list")).alias("found")))
    same = (F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("url") == F.col("hit_url"))
            & (F.col("time") == F.col("hit_time")))
    lists = F.coalesce("found", F.array().cast("array<string>"))
    return rows.join(hits, same, "left").select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), F.col("time").alias(time_column),
        lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
