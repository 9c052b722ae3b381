"""Loading the warehouse: per-table loads, a full refresh, and export.

The day-keyed loads pick the days of ``s``..``e`` of which nothing is stored yet (every
day when forced); the amber load picks files that were not loaded yet, as a late file may
replace events of any day.  A refresh runs the five fact loads, then builds the camera
dimension from the loaded facts and records facts whose keys miss a dimension.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.operators.rollups import activity_span
from citycams.plans.amber import (
    amber_conform,
    amber_load,
    amber_rows,
    conformance_rules,
    failed_rules,
    landed_amber_lines,
)
from citycams.plans.cameras import camera_dimension, speed_camera_list
from citycams.plans.ledger import by_program, financial_load
from citycams.plans.common import TableLoad
from citycams.plans.officers import rejection_load, rejection_rows
from citycams.plans.reports import signal_report_values
from citycams.plans.traffic import camera_activity_span, traffic_load, traffic_rows
from citycams.plans.violations import (
    conform_client_summary,
    landed_client_summary,
    landed_lane_lines,
    violation_load,
    violation_rows,
)
from citycams.schemas import (
    AMBER_TIME_REJECTS,
    CAM_LOCATIONS,
    FINANCIAL,
    REJECTIONS,
    SIGNAL_REPORTS,
    TRAFFIC_COUNTS,
    VIOLATION_CATEGORIES,
    VIOLATIONS,
    WAREHOUSE_TABLES,
)
from citycams.session import run_path
from citycams.sinks.warehouse import Warehouse
from citycams.sources.landing import landed

class WarehouseLoader:
    """Runs the loads of one landing folder into one warehouse.

    With ``check``, rows that break a table's rules are quarantined before the current
    row of a key is chosen, so they never replace a good one.
    """

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse, check: bool = True):
        self.spark = spark
        self.root = root
        self.wh = warehouse
        self.check = check

    def load_traffic_counts(self, s=None, e=None, force=False) -> None:
        self.wh.load_days(traffic_load(self.spark, self.root, s, e), "date", s, e, force, self.check)

    def load_violations(self, s=None, e=None, force=False) -> None:
        self.wh.seed_categories()
        self.wh.load_days(violation_load(self.spark, self.root, s, e), "date", s, e, force, self.check)

    def load_financials(self, s=None, e=None, force=False, program: str | None = None) -> None:
        """Load the ledger lines of all camera programmes, or of OH, RL or SC alone.

        The financial key has no line number, so lines of one journal entry and account
        replace each other; ``collapsed_keys`` of the warehouse lists such keys.  Days count
        as loaded per account, so programmes can be loaded in any order.
        """
        load = financial_load(self.spark, self.root, program, complete=self.check)
        self.wh.load_days(load, "ledger_posting_date", s, e, force, self.check)

    def load_amber_rejects(self, s=None, e=None, force=False) -> None:
        """Load amber events from files that were not loaded yet, whatever their days."""
        lines = landed_amber_lines(self.spark, self.root)
        if not force:
            known = self.wh.load_log(AMBER_TIME_REJECTS.name).select("source_file")
            lines = lines.join(known, "source_file", "left_anti")
        if not lines.isEmpty():
            self.wh.load_files(amber_rows(lines), self.check)

    def load_rejections(self, s=None, e=None, force=False) -> None:
        self.wh.load_days(rejection_load(self.spark, self.root, s, e), "date", s, e, force, self.check)

    def load_cam_locations(self, strict: bool = False) -> DataFrame:
        """Build cameras with activity dates from the loaded facts; returns missing keys.

        With ``strict``, location codes without a camera end the build with an error that
        names them, after the cameras are written.
        """
        spans = activity_span(self.wh.read(TRAFFIC_COUNTS), self.wh.read(VIOLATIONS))
        cameras = camera_dimension(self.spark, self.root, spans)
        described = F.coalesce("locationdescription", F.lit(""))
        self.wh.replace_dimension(CAM_LOCATIONS, cameras.withColumn("locationdescription", described))
        missing = self.wh.foreign_key_report(self.wh.read(CAM_LOCATIONS))
        if strict:
            codes = missing.where("key_column = 'location_code' and fact_table <> 'amber_time_rejects'")
            row = codes.agg(F.array_sort(F.collect_set("key_value")).alias("codes")).first()
            if row.codes:
                raise ValueError(f"location codes without a camera: {', '.join(row.codes)}")
        return missing

    def refresh(self, s=None, e=None, force=False, parallel: bool = True) -> DataFrame:
        """Run the five fact loads, then build the cameras; counts per table.

        The fact loads write disjoint folders, so they are submitted together as
        concurrent Spark jobs; the camera build needs their output and runs after them.
        """
        loads = [
            self.load_traffic_counts,
            self.load_violations,
            self.load_financials,
            self.load_amber_rejects,
            self.load_rejections,
        ]
        if parallel:
            with ThreadPoolExecutor(max_workers=len(loads)) as pool:
                for future in [pool.submit(load, s, e, force) for load in loads]:
                    future.result()
        else:
            for load in loads:
                load(s, e, force)
        self.load_cam_locations()
        return self.wh.row_counts()


def _new_loader(spark: SparkSession, root: str, check: bool = True) -> WarehouseLoader:
    """A loader into a new, empty warehouse under the checkpoint folder."""
    return WarehouseLoader(spark, root, Warehouse(spark, run_path(spark, "warehouse")), check)


def store_violations(spark: SparkSession, root: str) -> DataFrame:
    """Load daily outcome counts per camera into a new warehouse; the stored table."""
    loader = _new_loader(spark, root, check=False)
    loader.load_violations()
    return loader.wh.read(VIOLATIONS)


def store_traffic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load daily vehicle counts per camera into a new warehouse; the stored table."""
    loader = _new_loader(spark, root, check=False)
    loader.load_traffic_counts()
    return loader.wh.read(TRAFFIC_COUNTS)


def store_amber_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Load amber-time rejects into a new warehouse; the stored table."""
    loader = _new_loader(spark, root, check=False)
    loader.load_amber_rejects()
    return loader.wh.read(AMBER_TIME_REJECTS)


def store_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Load reject-reason totals into a new warehouse; the stored table."""
    loader = _new_loader(spark, root, check=False)
    loader.load_rejections()
    return loader.wh.read(REJECTIONS)


def store_financials(spark: SparkSession, root: str) -> DataFrame:
    """Load the camera programmes' ledger lines into a new warehouse; the stored table."""
    loader = _new_loader(spark, root, check=False)
    loader.load_financials()
    return loader.wh.read(FINANCIAL)


def load_program_financials(spark: SparkSession, root: str, cam_type: str | None = None) -> DataFrame:
    """Load the ledger of one camera programme (OH, RL or SC) or all into a new warehouse.

    Returns the stored rows once per programme whose accounts hold them.
    """
    loader = _new_loader(spark, root)
    loader.load_financials(program=cam_type)
    columns = ("program", "journal_entry_no", "account_no", "ledger_posting_date", "legacy_account_no", "amount")
    return by_program(loader.wh.read(FINANCIAL), cam_type).select(*columns)


def load_signal_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load the signal feed's other reports into a new warehouse, one value per row."""
    warehouse = Warehouse(spark, run_path(spark, "warehouse"))
    warehouse.load_days(signal_report_values(spark, root), "report_date")
    return warehouse.read(SIGNAL_REPORTS)


def _built_cameras(spark: SparkSession, root: str) -> tuple[Warehouse, DataFrame]:
    """Write the camera dimension to a new warehouse; also the codes that it lacks.

    Codes (``location_code``) come from the violations and traffic counts; ``listed``
    tells whether the speed feed's pick list holds them.  They are quarantined too.
    """
    warehouse = Warehouse(spark, run_path(spark, "warehouse"))
    described = F.coalesce("locationdescription", F.lit(""))
    # One row per code of the facts, which are read only once.
    spans = camera_activity_span(spark, root).checkpoint()
    warehouse.replace_dimension(
        CAM_LOCATIONS, camera_dimension(spark, root, spans).withColumn("locationdescription", described)
    )
    listed = speed_camera_list(spark, root).select("location_code", F.lit(True).alias("listed"))
    missing = (
        spans.select("location_code")
        .where("location_code is not null")
        .join(warehouse.read(CAM_LOCATIONS), "location_code", "left_anti")
        .join(listed, "location_code", "left")
        .select("location_code", F.coalesce("listed", F.lit(False)).alias("listed"))
        .checkpoint()
    )
    reason = F.when(F.col("listed"), "not_located").otherwise("not_listed")
    warehouse.append_quarantine(
        CAM_LOCATIONS.name,
        missing.select(
            F.lit("orphan_location").alias("source"),
            F.array(reason).alias("reasons"),
            F.to_json(F.struct("location_code")).alias("row"),
        ),
    )
    return warehouse, missing


def store_cameras(spark: SparkSession, root: str) -> DataFrame:
    """Build the camera dimension into a new warehouse; the stored table.

    Location codes of the facts without a camera are quarantined beside it.
    """
    return _built_cameras(spark, root)[0].read(CAM_LOCATIONS)


def camera_build_gate(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Build the camera dimension and tell which location codes of the facts it lacks.

    The cameras are written first.  Missing codes of the speed feed's pick list could not
    be located; the others are in no list.  With ``strict``, missing codes end the build
    with an error that names them.
    """
    warehouse, missing = _built_cameras(spark, root)
    cameras = warehouse.read(CAM_LOCATIONS)
    code = F.col("location_code")
    result = missing.agg(
        F.array_sort(F.collect_list(F.when(F.col("listed"), code))).alias("not_located"),
        F.array_sort(F.collect_list(F.when(~F.col("listed"), code))).alias("not_listed"),
    )
    counted = cameras.agg(F.count_distinct("location_code").alias("cameras"))
    passed = (F.size("not_located") + F.size("not_listed")) == 0
    row = result.join(counted, how="cross").select(passed.alias("passed"), "cameras", "not_located", "not_listed")
    if strict:
        found = row.first()
        if not found.passed:
            raise ValueError(f"location codes without a camera: {', '.join(found.not_located + found.not_listed)}")
    return row


def scheduled_loads(
    spark: SparkSession,
    root: str,
    first: dt.date = dt.date(2023, 4, 1),
    last: dt.date = dt.date(2023, 9, 1),
    force: bool = False,
) -> DataFrame:
    """Run the day-keyed loads on the first of each month, seeing only what had landed.

    Each run covers the 90 days before it and loads those without rows (all when forced).
    Per table and day: the run that loaded it, the rows stored, and how many rows of a load
    over all lines the stored day lacks or holds with other values.
    """
    warehouse = Warehouse(spark, run_path(spark, "warehouse"))
    books, signals = (landed(spark, root, t) for t in ("workbook_rows", "signal_traffic_lines"))
    lanes, clients = landed_lane_lines(spark, root), landed_client_summary(spark, root)

    def loads(before: dt.date | None = None) -> list[TableLoad]:
        """The three loads over lines that landed before a day, or over all."""
        seen = F.lit(True) if before is None else F.col("landed_at") < F.lit(before).cast("timestamp_ntz")
        return [
            traffic_rows(books.where(seen), signals.where(seen)),
            violation_rows(lanes.where(seen), clients.where(seen)),
            rejection_rows(books.where(seen)),
        ]

    run = first
    while run <= last:
        s, e = str(run - dt.timedelta(days=90)), str(run - dt.timedelta(days=1))
        at = dt.datetime.combine(run, dt.time())
        with ThreadPoolExecutor(max_workers=3) as pool:  # the tables share no folder
            tasks = [
                pool.submit(warehouse.load_days, load, "date", s, e, force, False, at) for load in loads(run)
            ]
            for task in tasks:
                task.result()
        run = (run.replace(day=1) + dt.timedelta(days=32)).replace(day=1)

    out = None
    for load in loads():
        spec = load.spec
        keyed = " and ".join(f"{column} is not null" for column in spec.key)
        current, stored = load.rows.where(keyed), warehouse.read(spec).where(keyed)
        days = current.select(F.col("date").alias("day")).distinct()
        runs = warehouse.load_log(spec.name).groupBy("day").agg(F.max("loaded_at").cast("date").alias("run_day"))
        rows = stored.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
        outdated = current.subtract(stored).groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("outdated"))
        part = days.join(runs, "day", "left").join(rows, "day", "left").join(outdated, "day", "left")
        part = part.select(F.lit(spec.name).alias("table_name"), "day", "run_day", "rows", "outdated")
        out = part if out is None else out.unionByName(part)
    return out.na.fill(0, ["rows", "outdated"])


def _write_apart(spark: SparkSession, name: str, valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Write accepted and quarantined rows to two folders; returns the accepted ones."""
    folder = run_path(spark, name)
    quarantined.write.parquet(f"{folder}/quarantined")
    valid.write.parquet(f"{folder}/valid")
    return spark.read.parquet(f"{folder}/valid")


def violation_conform(spark: SparkSession, root: str) -> DataFrame:
    """Signal client-summary lines as violation rows; the others are written apart."""
    result = conform_client_summary(landed_client_summary(spark, root))
    columns = ("source_file", "line_no", "date", "location_code", "count", "violation_cat", "details")
    return _write_apart(spark, "violation-conform", result.rows.select(*columns), result.quarantine)


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Whether each amber line fits the warehouse, and the rules that it breaks.

    Fitting lines and the others are written to two folders and read back.
    """
    folder = run_path(spark, "schema-conformance")
    checked = amber_conform(spark, root).withColumn("failed", failed_rules(conformance_rules()))
    checked.withColumn("valid", F.size("failed") == 0).write.partitionBy("valid").parquet(folder)
    # The folder names give the flag back as text.
    return spark.read.parquet(folder).select("source_file", "line_no", F.col("valid").cast("boolean"), "failed")


def refresh_warehouse(spark: SparkSession, root: str, s: str | None = None, e: str | None = None) -> DataFrame:
    """Run every load into a new, empty warehouse; rows and quarantine per table.

    The warehouse is written under the session's checkpoint folder.
    """
    return _new_loader(spark, root).refresh(s, e)


def violation_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension as the violation load seeds it before any fact."""
    warehouse = Warehouse(spark, run_path(spark, "warehouse"))
    warehouse.seed_categories()
    return warehouse.read(VIOLATION_CATEGORIES)


def keyed_upsert(
    spark: SparkSession, root: str, target_end: str = "2023-04-30", landed_before: str = "2023-05-01"
) -> DataFrame:
    """Merge a later landing of violations into an existing violations table.

    The existing table holds the lines of March and April that had landed by
    ``landed_before``; every other line is the later batch.  The batch
    replaces rows by key; stored files are neither rewritten nor deleted.
    """
    in_target = (
        (F.col("report_date") >= F.lit("2023-03-01").cast("date"))
        & (F.col("report_date") <= F.lit(target_end).cast("date"))
        & (F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
    )
    lanes, clients = landed_lane_lines(spark, root), landed_client_summary(spark, root)
    target = violation_rows(lanes.where(in_target), clients.where(in_target)).rows
    batch = violation_rows(lanes.where(~in_target), clients.where(~in_target)).rows
    wh = Warehouse(spark, run_path(spark, "upsert"))
    wh.upsert(VIOLATIONS, target)
    wh.upsert(VIOLATIONS, batch)
    return wh.read(VIOLATIONS)


def load_cam_locations_into(spark: SparkSession, root: str, warehouse_root: str) -> DataFrame:
    """Build the camera dimension into a warehouse; returns the orphan codes."""
    return WarehouseLoader(spark, root, Warehouse(spark, warehouse_root)).load_cam_locations()


def warehouse_export_sql(spark: SparkSession, root: str) -> DataFrame:
    """Write the warehouse tables to a SQL database and read them back.

    The tables are loaded into a new Parquet warehouse, copied to an embedded
    in-memory database, and read back from it; the result lists each table
    with its row count in the warehouse and in the database.
    """
    from citycams.sinks.sql_database import EMBEDDED_URL, read_table, write_table

    loader = _new_loader(spark, root)
    loader.refresh()
    url = EMBEDDED_URL.format(name=f"warehouse_{uuid.uuid4().hex[:8]}")
    out = None
    for spec in WAREHOUSE_TABLES:
        rows = loader.wh.read(spec)
        write_table(rows, url, spec.name.upper())
        back = read_table(spark, url, spec.name.upper())
        counted = back.agg(F.count(F.lit(1)).alias("db_rows")).select(
            F.lit(spec.name).alias("table_name"), "db_rows"
        )
        out = counted if out is None else out.unionByName(counted)
    stored = loader.wh.row_counts().select("table_name", F.col("rows").alias("warehouse_rows"))
    return stored.join(out, "table_name")


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines each load leaves out, per target table, feed and reason.

    A daily data-quality report: how many lines each fact load would quarantine,
    and on how many report days they occur.
    """
    parts = [
        ("violations", violation_load(spark, root).quarantine),
        ("traffic_counts", traffic_load(spark, root).quarantine),
        ("amber_time_rejects", amber_load(spark, root).quarantine),
        ("rejections", rejection_load(spark, root).quarantine),
        ("financial", financial_load(spark, root).quarantine),
    ]
    allq = None
    for table, q in parts:
        tagged = q.select(F.lit(table).alias("table_name"), "feed", "reason", "day")
        allq = tagged if allq is None else allq.unionByName(tagged)
    return allq.groupBy("table_name", "feed", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("day").alias("days")
    )


def jdbc_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The violations fact written to a SQL database and read back.

    The read is split on ``violation_cat`` so the database is queried in
    parallel; the rows read back equal the loaded fact exactly.
    """
    from citycams.sinks.sql_database import EMBEDDED_URL, read_table, write_table

    url = EMBEDDED_URL.format(name=f"roundtrip_{uuid.uuid4().hex[:8]}")
    rows = violation_load(spark, root).rows
    write_table(rows, url, "VIOLATIONS")
    back = read_table(spark, url, "VIOLATIONS", partition_column="violation_cat", bounds=(0, 6), partitions=6)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c) for c in VIOLATIONS.column_names])
