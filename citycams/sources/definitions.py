"""Speed-feed report definitions: JSON bodies with parameters and pick lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases in ``Message`` that mark a body as an error response.
ERROR_PHRASES = (
    "No HTTP resource was found that matches the request URI",
    "An error has occurred",
)

DEFINITION_SCHEMA = (
    "Message string, "
    "Definition struct<ReportName: string>, "
    "Parameters array<struct<ParmTitle: string, ParmDataType: string, ParmValue: string, "
    "ParmList: array<struct<Value: string, Description: string>>>>"
)


def decoded(definitions: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed body) and ``valid`` (no error message)."""
    doc = F.from_json("body", DEFINITION_SCHEMA)
    msg = F.coalesce(doc["Message"], F.lit(""))
    valid = F.lit(True)
    for phrase in ERROR_PHRASES:
        valid = valid & ~msg.contains(phrase)
    return definitions.withColumn("doc", doc).withColumn("valid", valid)


def latest_valid(definitions: DataFrame, report_name: str) -> DataFrame:
    """The valid body of ``report_name`` fetched last (ties: greater id).

    The choice is an aggregate to one row, joined back as a one-row side.
    """
    docs = decoded(definitions).where((F.col("report_name") == report_name) & F.col("valid"))
    latest = docs.agg(F.max_by("def_id", F.struct("fetched_at", "def_id")).alias("def_id"))
    return docs.join(F.broadcast(latest), "def_id", "left_semi")


def pick_list(docs: DataFrame, title: str | None = None) -> DataFrame:
    """Pick-list entries as (def_id, parm_pos, entry_pos, value, description)."""
    params = docs.select("def_id", F.posexplode(F.col("doc.Parameters")).alias("parm_pos", "p"))
    if title is not None:
        params = params.where(F.col("p.ParmTitle") == title)
    entries = params.select("def_id", "parm_pos", F.posexplode(F.col("p.ParmList")).alias("entry_pos", "entry"))
    return entries.select(
        "def_id",
        "parm_pos",
        "entry_pos",
        F.col("entry.Value").alias("value"),
        F.col("entry.Description").alias("description"),
    )


def list_order() -> Column:
    return F.struct("parm_pos", "entry_pos")
