"""The Parquet warehouse: typed tables of row versions, quarantine and a load log.

Each table lives in ``<root>/<table>`` and only ever grows: a load appends the rows
that landed, each with a ``version`` that ranks it among others of its key, and a read
takes the highest version of each key.  The order of loads therefore does not matter,
a load that ran twice or stopped halfway changes nothing once it is repeated, and
nothing stored is ever at risk.  Tables whose key holds a day are partitioned by it.

Folding keeps reads fast: it writes one row per key for each day that was loaded again,
and lists the files which reads may skip from then on.

Rows that break the table's type, not-null or length rules go to ``_quarantine`` with
the names of the failed rules, and so do landed lines that a load leaves out.  What was
loaded is recorded in ``_load_log`` after the rows are written.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.fs import exists, newest_edition, write_edition
from citycams.operators.checks import foreign_key_failures
from citycams.operators.dedup import latest_per_key
from citycams.plans.common import TableLoad, in_range
from citycams.schemas import (
    AMBER_TIME_REJECTS,
    TRAFFIC_COUNTS,
    VIOLATION_CATEGORIES,
    VIOLATIONS,
    WAREHOUSE_TABLES,
    TableSpec,
    category_seed,
)
from citycams.session import checkpoint_dir

VERSION_DDL = (
    "struct<forced: bigint, priority: int, landed_at: timestamp_ntz, source_file: string, line_no: int, revision: bigint>"
)
QUARANTINE_DDL = "table_name string, source string, reasons array<string>, row string, lines bigint"
LOG_DDL = "table_name string, day date, source_file string, part string, loaded_at timestamp_ntz"
FOLDED_DDL = "table_name string, file string"


def rule_failures(spec: TableSpec) -> Column:
    """Names of the type, not-null and length rules a row breaks, in column order."""
    checks = []
    for name, kind in spec.columns:
        value = F.col(name).try_cast(kind)
        checks.append(F.when(F.col(name).isNotNull() & value.isNull(), F.lit(f"{name}_bad_type")))
        if name in spec.not_null:
            checks.append(F.when(F.col(name).isNull(), F.lit(f"{name}_not_null")))
        if name in spec.lengths:
            checks.append(F.when(F.length(name) > spec.lengths[name], F.lit(f"{name}_too_long")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_conforming(rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Rows that fit the table (with its types), and the others for the quarantine."""
    others = [c for c in rows.columns if c not in spec.column_names]
    checked = rows.withColumn("failed", rule_failures(spec))
    good = checked.where(F.size("failed") == 0).select(
        *[F.col(c).try_cast(t).alias(c) for c, t in spec.columns], *others
    )
    row = F.struct(*[c for c in rows.columns])
    bad = checked.where(F.size("failed") > 0).select(
        F.lit("conformance").alias("source"), F.col("failed").alias("reasons"), F.to_json(row).alias("row")
    )
    return good, bad


class Warehouse:
    """A warehouse folder and the operations that keep it consistent."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        checkpoint_dir(spark)

    # ------------------------------------------------------------ reads
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, folder: str, ddl: str) -> DataFrame:
        empty = self.spark.createDataFrame([], ddl)
        path = self.path(folder)
        if not exists(self.spark, path):
            return empty
        return self.spark.read.schema(empty.schema).parquet(path)

    def versions(self, spec: TableSpec) -> DataFrame:
        """All loaded rows of a table with their ``version``."""
        return self._read(spec.name, f"{spec.ddl}, version {VERSION_DDL}")

    def read(self, spec: TableSpec) -> DataFrame:
        """The current row of each key (empty with its schema when not yet written)."""
        return latest_per_key(self._current(spec), spec.key, ["version"]).select(*spec.column_names)

    def folded_files(self, spec: TableSpec) -> DataFrame:
        """Files (``file``, below the warehouse folder) that no read of the table needs any more."""
        return self._read("_folded_files", FOLDED_DDL).where(F.col("table_name") == spec.name).select("file")

    def _current(self, spec: TableSpec) -> DataFrame:
        """The highest version of each key, and perhaps others."""
        if not exists(self.spark, self.path(f"_folded_files/table_name={spec.name}")):
            return self.versions(spec)
        return self._versions_in(spec, self._needed_files(spec))

    def _needed_files(self, spec: TableSpec) -> dict[str, list[str]]:
        """File names by folder: the loaded rows, and those that folding wrote."""
        folded = {row.file for row in self.folded_files(spec).collect()}
        needed = {}
        for folder in (spec.name, f"_folded/{spec.name}"):
            stored = self._read(folder, f"{spec.ddl}, version {VERSION_DDL}").inputFiles()
            names = (unquote(file).rsplit(f"/{folder}/", 1)[1] for file in stored)
            needed[folder] = [name for name in names if f"{folder}/{name}" not in folded]
        return needed

    def _versions_in(self, spec: TableSpec, files: dict[str, list[str]]) -> DataFrame:
        """The row versions in some files of a table."""
        rows = self.spark.createDataFrame([], f"{spec.ddl}, version {VERSION_DDL}")
        reader = self.spark.read.schema(rows.schema)
        for folder, names in files.items():
            if names:
                paths = [self.path(f"{folder}/{name}") for name in names]
                rows = rows.unionByName(reader.option("basePath", self.path(folder)).parquet(*paths))
        return rows

    def collapsed_keys(self, spec: TableSpec) -> DataFrame:
        """Keys that several landed lines share, with the number of these lines."""
        lines = F.count_distinct("version").alias("collapsed")
        return self.versions(spec).groupBy(*spec.key).agg(lines).where("collapsed > 1")

    def quarantine(self) -> DataFrame:
        """Quarantined rows of all tables, each once however often it was loaded."""
        left_out = self._read("_quarantine", QUARANTINE_DDL).dropDuplicates(["table_name", "source", "row"])
        missing_keys = newest_edition(self.spark, self.path("_foreign_keys"))
        if missing_keys is None:
            return left_out
        return left_out.unionByName(self.spark.read.schema(left_out.schema).parquet(missing_keys))

    def load_log(self, table: str) -> DataFrame:
        return self._read("_load_log", LOG_DDL).where(F.col("table_name") == table)

    # ----------------------------------------------------------- writes
    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Add row versions: the table's columns and ``version``."""
        rows = rows.select(*spec.column_names, F.col("version").cast(VERSION_DDL).alias("version"))
        self._append_to(spec.name, spec, rows)

    def _append_to(self, folder: str, spec: TableSpec, rows: DataFrame) -> None:
        if spec.partition_by:
            # A day's rows go to one task, unless they are many.
            rows = rows.hint("rebalance", spec.partition_by)
        writer = rows.write.mode("append")
        (writer.partitionBy(spec.partition_by) if spec.partition_by else writer).parquet(self.path(folder))

    def fold(self, spec: TableSpec) -> None:
        """Reduce days that were loaded more than once to one row per key, for faster reads.

        A table without days is folded whole.  No file is removed: the folded rows are
        written first, then the files they stand for are listed in ``folded_files``.  So a
        fold that stops halfway changes nothing, and loads and reads may run beside it.
        """
        needed = self._needed_files(spec)

        def day(name: str) -> str:
            return name.rpartition("/")[0]

        files_of = Counter(day(name) for names in needed.values() for name in names)
        again = {day(name) for name in needed[spec.name] if files_of[day(name)] > 1}
        chosen = {folder: [name for name in names if day(name) in again] for folder, names in needed.items()}
        if not again:
            return
        self._append_to(f"_folded/{spec.name}", spec, latest_per_key(self._versions_in(spec, chosen), spec.key, ["version"]))
        files = [(f"{folder}/{name}",) for folder, names in chosen.items() for name in names]
        listed = self.spark.createDataFrame(files, "file string").coalesce(1)
        listed.write.mode("append").parquet(self.path(f"_folded_files/table_name={spec.name}"))

    def upsert(self, spec: TableSpec, batch: DataFrame) -> None:
        """Insert or replace ``batch`` rows by key, whatever is stored; never delete.

        ``batch`` must hold one row per key.  It wins over all earlier rows, also over
        those that landed later.
        """
        last = self._current(spec).agg(F.max("version.forced")).first()[0] or 0
        fields = [
            F.lit(last + 1).alias("forced"),
            *[F.lit(None).alias(n) for n in ("priority", "landed_at", "source_file", "line_no")],
            F.lit(0).alias("revision"),
        ]
        self.append(spec, batch.withColumn("version", F.struct(*fields)))

    def append_quarantine(self, table: str, rows: DataFrame) -> None:
        """Add quarantined rows (``source``, ``reasons``, ``row``) of one table.

        Loads of different tables never write the same folder, so they can run at the
        same time.
        """
        rows = rows.select("source", "reasons", "row", F.lit(1).cast("bigint").alias("lines"))
        rows.write.mode("append").parquet(self.path(f"_quarantine/table_name={table}"))

    # ------------------------------------------------------------ loads
    def load_days(
        self,
        load: TableLoad,
        day: str,
        s: str | None = None,
        e: str | None = None,
        force: bool = False,
        check: bool = True,
        at: dt.datetime | None = None,
    ) -> None:
        """Load the days of ``s``..``e`` (default all) that have no rows yet; all when forced.

        ``day`` names the table's day column.  A day counts as loaded once rows of it are
        stored, so days that landed late are picked up by the next load.  If ``load`` has
        parts, such as accounts, this holds for each part of a day.  ``at`` is the load time
        to log, by default now.
        """
        part = F.lit(None).cast("string") if load.part is None else load.part
        # Bounded by the calendar and the number of parts.
        done = F.broadcast(
            self.load_log(load.spec.name).select(F.col("day").alias("done_day"), F.col("part").alias("done_part")).distinct()
        )

        def new(rows: DataFrame, column: str) -> DataFrame:
            dated = rows.where(F.col(column).isNotNull() & in_range(F.to_date(column), s, e))
            if force:
                return dated
            return dated.join(
                done, (F.to_date(column) == F.col("done_day")) & part.eqNullSafe(F.col("done_part")), "left_anti"
            )

        chosen = new(load.lines, day)
        if not check:  # undated lines belong to no day
            chosen = chosen.unionByName(load.lines.where(F.col(day).isNull()))
        left_out = load.quarantine.where("day is null").unionByName(new(load.quarantine, "day"))
        unit = [F.to_date(day).alias("day"), F.lit(None).alias("source_file"), part.alias("part")]
        self._load(load, chosen, left_out, unit, check, at)

    def load_files(self, load: TableLoad, check: bool = True) -> None:
        """Load all lines of ``load``, which come from files that were not loaded yet."""
        unit = [F.lit(None).alias("day"), F.col("version.source_file"), F.lit(None).alias("part")]
        self._load(load, load.lines, load.quarantine, unit, check)

    def _load(
        self,
        load: TableLoad,
        lines: DataFrame,
        left_out: DataFrame,
        unit: list[Column],
        check: bool,
        at: dt.datetime | None = None,
    ) -> None:
        spec = load.spec
        # The landed lines are scanned once for rows, quarantine and log.
        kept = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in [*load.shared, lines]]
        try:
            good, bad = split_conforming(lines, spec) if check else (lines, None)
            self.append(spec, good)
            reported = left_out.select(
                F.col("feed").alias("source"),
                F.array("reason").alias("reasons"),
                F.to_json(F.struct("source_file", "line_no", "day")).alias("row"),
            )
            self.append_quarantine(spec.name, reported if bad is None else reported.unionByName(bad))
            units = good.select(*unit).distinct()
            if not check:
                units = units.where("day is not null or source_file is not null")
            log = units.select(
                F.col("day").cast("date"),
                F.col("source_file").cast("string"),
                F.col("part").cast("string"),
                F.lit(at or dt.datetime.now()).cast("timestamp_ntz").alias("loaded_at"),
            )
            log.write.mode("append").parquet(self.path(f"_load_log/table_name={spec.name}"))
        finally:
            for df in kept:
                df.unpersist()

    def seed_categories(self) -> None:
        """Write the six category rows; writing them again changes nothing."""
        self.upsert(VIOLATION_CATEGORIES, category_seed(self.spark))

    def replace_dimension(self, spec: TableSpec, rows: DataFrame) -> None:
        """Upsert a dimension (one row per key) built from all landed data."""
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = split_conforming(rows, spec)
            self.upsert(spec, good)
            self.append_quarantine(spec.name, bad)
        finally:
            rows.unpersist()

    def foreign_key_report(self, dimension: DataFrame) -> DataFrame:
        """Record fact rows whose key misses its dimension; returns them.

        Null keys pass.  Rows stay in their fact table; each report replaces the one before,
        so rows that a later camera build resolves leave it.
        """
        violations = self.read(VIOLATIONS)
        failures = foreign_key_failures(
            [
                ("violations", "location_code", violations),
                ("traffic_counts", "location_code", self.read(TRAFFIC_COUNTS)),
                ("amber_time_rejects", "location_code", self.read(AMBER_TIME_REJECTS)),
                ("violations", "violation_cat", violations),
            ],
            {"location_code": dimension, "violation_cat": self.read(VIOLATION_CATEGORIES)},
        )
        failures = failures.checkpoint()
        report = failures.select(
            F.col("fact_table").alias("table_name"),
            F.lit("foreign_key").alias("source"),
            F.array(F.concat("key_column", F.lit("_foreign_key"))).alias("reasons"),
            F.to_json(F.struct("key_column", "key_value")).alias("row"),
            F.col("rows").alias("lines"),
        )
        write_edition(report, self.path("_foreign_keys"))
        return failures

    def row_counts(self) -> DataFrame:
        """Rows and quarantined lines per table, read from the warehouse."""
        zero = F.lit(0).cast("bigint")
        parts = [self.quarantine().select("table_name", zero.alias("rows"), F.col("lines").alias("quarantined"))]
        for spec in WAREHOUSE_TABLES:
            counted = self.read(spec).agg(F.count(F.lit(1)).alias("rows"))
            parts.append(counted.select(F.lit(spec.name).alias("table_name"), "rows", zero.alias("quarantined")))
        both = parts[0]
        for part in parts[1:]:
            both = both.unionByName(part)
        return both.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("quarantined").alias("quarantined"))
