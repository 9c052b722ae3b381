"""Analytics over the loaded facts: rankings, anomalies, shares, forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citycams.functions.text import trim_ws
from citycams.operators.dedup import latest_per_key
from citycams.plans.amber import load_amber_rejects
from citycams.plans.cameras import deployment_extract, signal_camera_rows, speed_camera_rows
from citycams.plans.common import ALL_LOCATIONS, in_range, version
from citycams.plans.ledger import account_key, by_program, financial_load
from citycams.plans.traffic import load_traffic_counts
from citycams.plans.violations import (
    SIGNAL_PRIORITY,
    SPEED_PRIORITY,
    conform_client_summary,
    issued_by_day,
    landed_client_summary,
    landed_lane_lines,
    lane_summary_scan,
    load_violations,
    speed_violations,
)
from citycams.schemas import VIOLATIONS
from citycams.sources.landing import landed

MAD_SCALE = 1.4826
ANOMALY_THRESHOLD = 3.5


def top_locations_by_issued(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` locations with most violations issued in each month.

    Issued counts are summed per (month, location) first; ranking then sees
    one row per location and month, and ``row_number() <= top`` is planned as
    a per-partition top-k before the final window.
    """
    monthly = (
        issued_by_day(load_violations(spark, root))
        .groupBy(F.trunc("date", "MM").alias("month"), "location_code")
        .agg(F.sum("issued").cast("bigint").alias("issued"))
    )
    w = Window.partitionBy("month").orderBy(F.col("issued").desc(), F.col("location_code").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("month", "rank", "location_code", "issued")


def violation_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Camera-days whose issued count is far from the camera's median.

    The robust score is (issued - median) / (1.4826 * MAD); a day is flagged
    when its absolute score exceeds 3.5.  Medians run over one value per
    camera and day, so each group is bounded by the calendar.
    """
    daily = issued_by_day(load_violations(spark, root))
    camera = Window.partitionBy("location_code")
    with_m = daily.withColumn("m", F.median("issued").over(camera))
    with_d = with_m.withColumn("d", F.median(F.abs(F.col("issued") - F.col("m"))).over(camera))
    scored = with_d.withColumn(
        "score", F.when(F.col("d") != 0, (F.col("issued") - F.col("m")) / (F.lit(MAD_SCALE) * F.col("d")))
    )
    return scored.select(
        "location_code",
        "date",
        "issued",
        F.col("score").cast("double").alias("score"),
        (F.abs("score") > ANOMALY_THRESHOLD).alias("flagged"),
    )


def lane_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle share per lane for each speed camera over all reports.

    Each report day counts once: only its latest landed file is used.
    """
    lanes = lane_summary_scan(spark, root)
    files = landed_files(spark, root)
    latest = files.groupBy("report_date").agg(
        F.max_by("source_file", F.struct("landed_at", "source_file")).alias("source_file")
    )
    chosen = lanes.join(latest, ["report_date", "source_file"], "left_semi")
    per_lane = chosen.groupBy(trim_ws("location_code").alias("location_code"), "lane").agg(
        F.coalesce(F.sum("vehicle_count"), F.lit(0)).cast("bigint").alias("vehicles")
    )
    total = F.sum("vehicles").over(Window.partitionBy("location_code"))
    return per_lane.withColumn("share", F.when(total != 0, F.col("vehicles") / total).cast("double"))


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Lane report files with their report day and landing time."""
    return (
        landed(spark, root, "lane_lines")
        .groupBy("report_date", "source_file")
        .agg(F.max("landed_at").alias("landed_at"))
    )


def traffic_count_forecast(
    spark: SparkSession, root: str, horizon_days: int = 7, history_weeks: int = 4
) -> DataFrame:
    """Next week's daily vehicle counts per camera from its loaded history.

    Seasonal-naive by weekday: the forecast for a day is the mean count of
    the same weekday over the camera's last ``history_weeks`` weeks of
    history.  The forecast days follow the camera's last loaded day.  Each camera's history is reduced to one row per
    weekday before the forecast days are generated, so no camera's rows are
    gathered in one place.
    """
    traffic = load_traffic_counts(spark, root).where(F.col("count").isNotNull())
    last = traffic.groupBy("location_code").agg(F.max("date").alias("last_day"))
    recent = traffic.join(last, "location_code").where(
        F.col("date") > F.date_sub("last_day", 7 * history_weeks)
    )
    by_weekday = recent.groupBy("location_code", "last_day", F.dayofweek("date").alias("weekday")).agg(
        F.avg("count").alias("mean_count"), F.count(F.lit(1)).alias("days_used")
    )
    days = last.select(
        "location_code",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("date"),
    )
    return days.join(
        by_weekday.drop("last_day"),
        (days.location_code == by_weekday.location_code) & (F.dayofweek(days.date) == by_weekday.weekday),
        "left",
    ).select(
        days.location_code,
        days.date,
        F.col("mean_count").cast("double").alias("forecast"),
        F.coalesce(F.col("days_used"), F.lit(0)).alias("history_days"),
    )


#: Ledger accounts that take in fines, without dashes.
FINE_ACCOUNTS = ("10010000002030794100403752", "A00119120300000", "A00119220300000", "A00119320300000")


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger amounts against violations issued, per camera programme and month.

    A month with issued violations and no entry on a fines account is ``unposted``.
    """
    month = F.trunc("ledger_posting_date", "MM").alias("month")
    fines = account_key().isin(*FINE_ACCOUNTS)
    money = by_program(financial_load(spark, root, complete=True).rows).groupBy("program", month).agg(
        F.sum("amount").alias("net_amount"),
        F.sum(F.when(fines, F.col("amount"))).alias("receipts"),
        F.count_if(fines).alias("receipt_entries"),
    )
    columns = [*VIOLATIONS.column_names, "program"]
    speed = speed_violations(landed_lane_lines(spark, root)).rows.withColumn("program", F.lit("SC"))
    signal = conform_client_summary(landed_client_summary(spark, root)).rows.withColumnRenamed("cam_type", "program")
    both = speed.select(*columns, version(SPEED_PRIORITY)).unionByName(signal.select(*columns, version(SIGNAL_PRIORITY)))
    issued = (
        latest_per_key(both.where("violation_cat = 5"), VIOLATIONS.key, ["version"])
        .groupBy("program", F.trunc("date", "MM").alias("month"))
        .agg(F.sum("count").cast("bigint").alias("issued"))
    )
    joined = money.join(issued, ["program", "month"], "full").na.fill(0, ["receipt_entries", "issued"])
    amounts = [F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("net_amount", "receipts")]
    joined = joined.select("program", "month", *amounts, "receipt_entries", "issued")
    return joined.select(
        "*",
        F.when(F.col("issued") != 0, F.col("receipts").cast("double") / F.col("issued")).alias("receipts_per_issued"),
        ((F.col("issued") > 0) & (F.col("receipt_entries") == 0)).alias("unposted"),
    )


def deployment_violation_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Issued violations per camera-day inside and outside mobile deployments."""
    mobile = F.lower(trim_ws("equip_type")) == "mobile"
    periods = deployment_extract(spark, root).where(mobile & (F.col("end_time") >= F.col("start_time")))
    code = F.regexp_extract(trim_ws("location"), "^([0-9]+)", 1).try_cast("bigint").cast("string")
    days = F.sequence(F.to_date("start_time"), F.to_date("end_time"))
    deployed = periods.select(code.alias("location_code"), F.explode(days).alias("date")).where(
        "location_code is not null"
    )
    deployed = deployed.distinct().withColumn("inside", F.lit(True))
    issued = F.sum(F.when(F.col("violation_cat") == 5, F.col("count")).otherwise(0)).alias("issued")
    camera_days = load_violations(spark, root).groupBy("location_code", "date").agg(issued)
    judged = camera_days.join(deployed, ["location_code", "date"], "left")
    sides = {"inside": F.col("inside").isNotNull(), "outside": F.col("inside").isNull()}
    sums = [
        total.cast("bigint").alias(f"{name}_{side}")
        for side, here in sides.items()
        for name, total in (("days", F.count_if(here)), ("issued", F.sum(F.when(here, F.col("issued")))))
    ]
    totals = judged.groupBy("location_code").agg(*sums)
    found = deployed.select("location_code").distinct().join(totals, "location_code", "left").na.fill(0)
    return found.select(
        "location_code",
        *[
            column
            for side in sides
            for column in (
                F.col(f"days_{side}"),
                F.col(f"issued_{side}"),
                F.when(F.col(f"days_{side}") != 0, F.col(f"issued_{side}") / F.col(f"days_{side}")).alias(f"per_day_{side}"),
            )
        ],
    )


def camera_scorecard(
    spark: SparkSession,
    root: str,
    s: str | None = None,
    e: str | None = None,
    location: str = f"{ALL_LOCATIONS},All Locations",
) -> DataFrame:
    """Vehicles, outcomes and amber rejects per camera and month, with its address.

    ``location`` is ``'<code>,<label>'``; code 999 stands for all cameras.  Facts without a
    camera stay.
    """
    outcomes = ("in_process", "non_violations", "controllable", "uncontrollable", "issued")
    measures = ("vehicles", *outcomes, "amber_rejects")
    zero = F.lit(0).cast("bigint")

    def monthly(facts: DataFrame, day: str, sums: dict[str, Column]) -> DataFrame:
        kept = facts.where(F.col("location_code").isNotNull() & in_range(F.to_date(day), s, e))
        grouped = kept.groupBy("location_code", F.trunc(F.to_date(day), "MM").alias("month"))
        return grouped.agg(*[F.coalesce(sums.get(m, zero), zero).cast("bigint").alias(m) for m in measures])

    by_outcome = {
        name: F.sum(F.when(F.col("violation_cat") == n, F.col("count"))) for n, name in enumerate(outcomes, 1)
    }
    facts = (
        monthly(load_traffic_counts(spark, root), "date", {"vehicles": F.sum("count")})
        .unionByName(monthly(load_violations(spark, root), "date", by_outcome))
        .unionByName(monthly(load_amber_rejects(spark, root), "violation_date", {"amber_rejects": F.count(F.lit(1))}))
    )
    code = location.split(",")[0]
    if code != str(ALL_LOCATIONS):
        facts = facts.where(F.col("location_code") == code)
    totals = facts.groupBy("location_code", "month").agg(*[F.sum(m).alias(m) for m in measures])
    no_spans = spark.createDataFrame([], "location_code string, first_day date, last_day date")
    named = [
        rows(spark, root, no_spans).select("location_code", "cam_type", "locationdescription", F.lit(n).alias("rank"))
        for n, rows in enumerate((signal_camera_rows, speed_camera_rows))
    ]
    cameras = latest_per_key(named[0].unionByName(named[1]), ["location_code"], ["rank"]).drop("rank")
    events = sum((F.col(name) for name in outcomes), zero)
    return totals.join(cameras, "location_code", "left").select(
        "location_code", "month", "cam_type", "locationdescription", *measures,
        F.when(events != 0, F.col("issued") / events).alias("issued_share"),
    )
