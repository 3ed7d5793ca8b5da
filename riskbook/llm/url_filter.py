"""Web captures judged by domain lists as they stood when each page was fetched.

List entries are dated: a domain is put on a list or taken off it. The entries
of a list and domain become validity intervals, and every capture is joined as
of its fetch time with the intervals of its host and of the domains above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.llm.tables import save, small


def host(url: Column) -> Column:
    """Lower-case host name of an absolute URL, without user, port and final dot; null if it has none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(found != "", found)


def domains(name: Column) -> Column:
    """A host name and all domains above it, e.g. a.b.org, b.org, org."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """(list, domain, valid_from, valid_to) from entries (list, domain, dated, listed).

    An entry holds until the next one of its list and domain; valid_to is null
    for the last. Of entries with the same date one that lists the domain wins.
    Entries without a domain, date or flag are ignored.
    """
    known = entries.where("domain is not null and dated is not null and listed is not null").select(
        F.col("list").alias("list"), F.lower("domain").alias("domain"), "dated", "listed")
    once = known.groupBy("list", "domain", "dated").agg(F.bool_or("listed").alias("listed"))
    following = F.lead("dated").over(Window.partitionBy("list", "domain").orderBy("dated"))
    return once.withColumn("valid_to", following).where("listed").select(
        "list", "domain", F.col("dated").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """(id, fetched_at, host, blocked, list, domain, valid_from), one row for each id, host and fetch time.

    A capture is blocked if an entry for its host or a domain above it was in
    force when it was fetched. The columns from ``list`` on name the entry with
    the longest domain, of those the latest and then the first list. Captures
    without a host or fetch time are not blocked.
    """
    intervals = small(save(validity(entries)))
    asked = captures.select(F.col(id_col).alias("id"), F.col(time_col).alias("fetched_at"),
                            host(F.col(url_col)).alias("host")).select(
        "id", "fetched_at", "host", F.explode_outer(domains(F.col("host"))).alias("domain"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    met = asked.join(intervals, (asked["domain"] == intervals["domain"]) & in_force, "left").select(
        "id", "fetched_at", "host", "list", intervals["domain"], "valid_from")
    order = F.struct(-F.length("domain"), -F.unix_micros(F.col("valid_from").cast("timestamp")), "list")
    entry = F.min_by(F.struct("list", "domain", "valid_from"), F.when(F.col("domain").isNotNull(), order))
    return met.groupBy("id", "fetched_at", "host").agg(
        F.count("domain").alias("met"), entry.alias("entry")).select(
        "id", "fetched_at", "host", (F.col("met") > 0).alias("blocked"), "entry.*")
