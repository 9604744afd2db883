"""URL filters that judge every capture by the lists of its own time.

List entries are dated: a domain is added to a list on one day and may be
removed on another. Entries become periods during which they hold; an as-of
join then finds, for every capture, the period of its host that covers the
fetch time. A capture is thus never judged by an entry that came later.

Only DataFrame functions are used. Entries are first matched with the distinct
hosts, where an entry also covers all subdomains. Each host's time line is cut
wherever a list begins or ceases to hold it. Each capture therefore meets at
most one period, and a host with very many captures can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: End of a period that is still open.
OPEN_END = "9999-12-31"


def url_host(url: str) -> Column:
    """Lower-case host of a URL without user, port and final dot; null when it has none."""
    host = F.regexp_extract(F.trim(F.col(url)), r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:\\]*)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_periods(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into periods ``(list_name, domain, valid_from, valid_to)``.

    ``entries`` holds list_name, domain, changed_on (date) and action ('add' or
    'remove'). An entry holds from the day it is added until the day it is
    removed, that day excluded. Both on one day means removed. Rows with a null
    or another action are ignored; repeated rows count once.
    """
    domain = F.regexp_replace(F.lower(F.trim("domain")), r"^(\*?\.)+|\.$", "")
    clean = (
        entries.select("list_name", domain.alias("domain"), "changed_on", "action")
        .where(F.col("action").isin("add", "remove") & (F.col("domain") != ""))
        .dropna()
        .distinct()
    )
    history = Window.partitionBy("list_name", "domain").orderBy("changed_on", "action")
    until = F.coalesce(F.lead("changed_on").over(history), F.lit(OPEN_END).cast("date"))
    return (
        clean.withColumn("valid_to", until)
        .where((F.col("action") == "add") & (F.col("changed_on") < F.col("valid_to")))
        .select("list_name", "domain", F.col("changed_on").alias("valid_from"), "valid_to")
    )


def merge_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Unite the overlapping or touching periods that agree in all ``keys``."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from", "valid_to")
    apart = F.coalesce(F.col("valid_from") > F.max("valid_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (
        periods.withColumn("apart", apart.cast("int"))
        .withColumn("run", F.sum("apart").over(in_order))
        .groupBy(*keys, "run")
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
        .drop("run")
    )


def cut_periods(periods: DataFrame, key: str) -> DataFrame:
    """Cut each key's time line at every change: ``(key, valid_from, valid_to, lists, listed_from)``.

    ``lists`` names the lists that hold throughout the period; ``listed_from``
    is the first day on which one of them held without a break since.
    """
    by_key = merge_periods(periods, key, "list_name").groupBy(key).agg(
        F.collect_list(F.struct("valid_from", "valid_to", "list_name")).alias("spans")
    )
    changes = F.array_sort(F.array_distinct(F.concat("spans.valid_from", "spans.valid_to")))

    def between(i: Column) -> Column:
        start = F.get("changes", i - 1)
        active = F.filter("spans", lambda span: (span["valid_from"] <= start) & (span["valid_to"] > start))
        return F.struct(start.alias("valid_from"), F.get("changes", i).alias("valid_to"), active.alias("active"))

    return (
        by_key.withColumn("changes", changes)
        .select(key, F.explode(F.transform(F.sequence(F.lit(1), F.size("changes") - 1), between)).alias("period"))
        .select(key, "period.*")
        .where(F.size("active") > 0)
        .select(
            key,
            "valid_from",
            "valid_to",
            F.array_sort("active.list_name").alias("lists"),
            F.array_min("active.valid_from").alias("listed_from"),
        )
    )


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, ``lists`` and ``listed_from`` to every capture.

    ``lists`` names the lists that held the host, or a domain above it, at the
    fetch time; ``listed_from`` is the first day on which one of them held it
    without a break since. Captures without a host or fetch time are not blocked. All rows
    and other columns stay; columns with a result's name are replaced.
    """
    rest = [F.col(f"`{c}`") for c in captures.columns if c.lower() not in ("blocked", "lists", "listed_from")]
    captures = captures.select(F.struct(*rest).alias("row"), url_host(url).alias("host"), F.to_date(fetched_at).alias("day"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = captures.select("host").dropna().distinct().select("host", F.explode(suffixes).alias("domain"))
    periods = cut_periods(hosts.join(validity_periods(entries), "domain"), "host").withColumnRenamed("host", "listed_host")
    covers = (F.col("host") == F.col("listed_host")) & (F.col("day") >= F.col("valid_from")) & (F.col("day") < F.col("valid_to"))
    found = captures.join(periods, covers, "left")
    return found.select("row.*", "lists", F.col("valid_from").isNotNull().alias("blocked"), "listed_from")
