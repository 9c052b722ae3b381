"""Judge web captures by the host list that was in force when they were fetched.

List entries are dated.  An entry holds from its day until the next entry for the same
host, so the dated entries become validity intervals.  Each capture is joined to the
intervals of its host and parent hosts as of its fetch time.  An entry that
lifts a block ends it and nothing more: blocks of parent hosts still hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Scheme, optional user and port around a host name; a last dot does not count.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``blocked``, ``valid_from`` and ``valid_until`` (exclusive, null: open).

    ``entries`` has ``host``, ``listed_at`` (timestamp) and ``blocked`` (false lifts an
    earlier entry).  Of entries for one host and time, a blocking one counts.  Entries
    with a null in any of these are left out; repeated entries count once.
    """
    known = entries.where("host is not null and listed_at is not null and blocked is not null")
    single = known.groupBy(F.lower("host").alias("host"), F.col("listed_at").alias("valid_from")).agg(
        F.max("blocked").alias("blocked")
    )
    following = Window.partitionBy("host").orderBy("valid_from")
    return single.withColumn("valid_until", F.lead("valid_from").over(following))


def judge_captures(
    captures: DataFrame, entries: DataFrame, url_column: str = "url", time_column: str = "fetched_at"
) -> DataFrame:
    """Add what the list said about each capture's host at its fetch time.

    Adds ``host``, ``listed_host`` (the host itself or its nearest parent that was blocked
    then, or else the nearest one with a lifted block), ``valid_from``, ``valid_until`` and
    ``blocked`` (false where no block was active).
    All rows and the other columns stay; existing columns of these names are replaced.  A
    null or unreadable address and a null time match no entry.  Captures are joined once
    per host with the host's whole history, so a busy host does not multiply rows.
    """
    added = ("host", "listed_host", "valid_from", "valid_until", "blocked")
    columns = [c for c in captures.columns if c not in added]
    host = F.nullif(F.lower(F.regexp_extract(url_column, HOST_PATTERN, 1)), F.lit(""))
    read = captures.select(F.struct(*columns).alias("capture"), host.alias("host"))
    time = F.col("capture")[time_column]
    hosts = read.select("host").where("host is not null").distinct()
    labels = F.split("host", r"\.")
    endings = F.expr("transform(sequence(1, size(labels)), n -> slice(labels, n, size(labels)))")
    parents = hosts.select("host", labels.alias("labels")).select("host", F.explode(endings).alias("part"))
    listed = validity_intervals(entries).withColumnRenamed("host", "listed_host")
    history = (
        parents.select("host", F.array_join("part", ".").alias("listed_host"), F.size("part").alias("depth"))
        .join(listed, "listed_host")
        .groupBy("host")
        .agg(
            F.collect_list(F.struct("blocked", "depth", "valid_from", "valid_until", "listed_host")).alias("history")
        )
    )
    active = F.filter(
        "history",
        lambda e: (e["valid_from"] <= time) & (e["valid_until"].isNull() | (time < e["valid_until"])),
    )
    entry = F.array_max(active)  # a block before a lifted one, then the deepest host
    return (
        read.join(history, "host", "left")
        .withColumn("entry", entry)
        .select(
            "capture.*",
            "host",
            "entry.listed_host",
            "entry.valid_from",
            "entry.valid_until",
            F.coalesce("entry.blocked", F.lit(False)).alias("blocked"),
        )
    )
