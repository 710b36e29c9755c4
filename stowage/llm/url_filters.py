"""URL filtering against lists as they stood when each page was fetched.

Lists are logs of dated changes.  The changes of an entry become validity
intervals, and an as-of join finds, for every capture, the entries that covered
its URL and were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.staging import broadcast_if_small, free_name, staged

# Scheme, user and password, host, port, path.
URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def url_keys(url: Column) -> Column:
    """All list entries that could cover a URL: its host, the domains above it, and its path's folders.

    For http://a.b.org/x/y these are a.b.org, b.org, org, a.b.org/x and a.b.org/x/y.
    Text that is no URL has none.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, URL, 1)), r"\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.filter(F.split(F.regexp_extract(url, URL, 2), "/"), lambda s: s != "")
    paths = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(folders)), lambda i: i > 0),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(folders, F.lit(1), i), "/")),
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def _entry_key(entry: str) -> Column:
    """A list entry as url_keys writes it: host in lower case and folders, without scheme, user, port, query and final slash."""
    url = F.concat(F.lit("x://"), F.regexp_replace(F.trim(entry), "^([A-Za-z][A-Za-z0-9+.-]*:)?//", ""))
    host = F.regexp_replace(F.lower(F.regexp_extract(url, URL, 1)), r"^\*?\.|\.$", "")
    folders = F.filter(F.split(F.regexp_extract(url, URL, 2), "/"), lambda s: s != "")
    return F.array_join(F.concat(F.array(host), folders), "/")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Rows (list, verdict, entry, valid_from, valid_to) from dated changes.

    ``changes`` has list, verdict (``block`` or ``allow``), entry, change
    (``add`` or ``remove``) and changed_at.  An entry is a host, which covers the
    hosts below it too (``*.`` before it says the same), or a host with folders;
    it may be written as a URL.  It is valid from the moment it is added to the
    next removal, and without end if none follows; adding it again meanwhile
    changes nothing.  At equal times an addition wins; changes without an entry
    or a time are void.
    """
    dated = changes.where("changed_at is not null").withColumn("entry", _entry_key("entry")).where("entry <> '' and entry not like '/%'")
    states = dated.groupBy("list", "verdict", "entry", "changed_at").agg(F.max(F.col("change") == "add").alias("active"))
    log = Window.partitionBy("list", "verdict", "entry").orderBy("changed_at")
    turns = states.withColumn("before", F.lag("active", 1, False).over(log)).where("active <> before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(log)).where("active").select(
        "list", "verdict", "entry", F.col("changed_at").alias("valid_from"), "valid_to"
    )


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at, ...) with ``blocked``, ``list``, ``entry``, ``listed_at`` and ``n_active``.

    The longest active entry that covers a URL decides; of equally long ones an
    ``allow`` does.  The last four columns describe that entry and count all
    active ones.  Captures that no entry covers, that lack a fetch time or whose
    URL can't be read are not blocked.  Columns with these names are replaced.
    """
    kept = captures.drop("blocked", "list", "entry", "listed_at", "n_active")
    intervals = broadcast_if_small(staged(validity_intervals(changes), "list-intervals"))
    asked = kept.select("url", "fetched_at").distinct().withColumn("entry", F.explode(url_keys(F.col("url"))))
    active = asked.join(intervals, "entry").where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    rank = F.struct(
        F.length("entry").alias("length"), (F.col("verdict") == "allow").alias("allow"), F.col("valid_from").alias("listed_at"), "entry", "list"
    )
    url, at = free_name(kept.columns, "asked_url"), free_name(kept.columns, "asked_at")
    verdicts = active.groupBy(F.col("url").alias(url), F.col("fetched_at").alias(at)).agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("n_active"))
    verdicts = verdicts.select(url, at, (~F.col("best.allow")).alias("blocked"), "best.list", "best.entry", "best.listed_at", "n_active")
    joined = kept.join(verdicts, (kept["url"] == verdicts[url]) & (kept["fetched_at"] == verdicts[at]), "left").drop(url, at)
    return joined.withColumns({"blocked": F.coalesce("blocked", F.lit(False)), "n_active": F.coalesce("n_active", F.lit(0).cast("long"))})
