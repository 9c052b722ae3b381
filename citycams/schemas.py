"""The warehouse: a star schema of two dimensions and five facts.

Each table lists its columns with Spark types, its primary key, the day column
it is partitioned by on disk (tables whose key holds no day are partitioned by
a hash bucket of the key instead), its not-null columns and the text lengths
the warehouse accepts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    partition_by: str | None = None
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)


CAM_LOCATIONS = TableSpec(
    "cam_locations",
    (
        ("location_code", "string"),
        ("locationdescription", "string"),
        ("lat", "decimal(6,4)"),
        ("long", "decimal(6,4)"),
        ("cam_type", "string"),
        ("effective_date", "date"),
        ("last_record", "date"),
        ("days_active", "int"),
        ("speed_limit", "int"),
        ("status", "boolean"),
    ),
    key=("location_code",),
    not_null=("location_code", "locationdescription", "cam_type"),
    lengths={"location_code": 100, "locationdescription": 100, "cam_type": 2},
)

VIOLATION_CATEGORIES = TableSpec(
    "violation_categories",
    (("violation_cat", "int"), ("description", "string")),
    key=("violation_cat",),
    not_null=("violation_cat",),
    lengths={"description": 100},
)

TRAFFIC_COUNTS = TableSpec(
    "traffic_counts",
    (("location_code", "string"), ("date", "date"), ("count", "int")),
    key=("location_code", "date"),
    partition_by="date",
    not_null=("location_code", "date"),
    lengths={"location_code": 100},
)

MONTHLY_OUTCOMES = TableSpec(
    "monthly_outcomes",
    (("location_code", "string"), ("month", "date"), ("violation_cat", "int"), ("events", "bigint")),
    key=("location_code", "month", "violation_cat"),
)

VIOLATIONS = TableSpec(
    "violations",
    (
        ("date", "date"),
        ("location_code", "string"),
        ("violation_cat", "int"),
        ("details", "string"),
        ("count", "int"),
    ),
    key=("date", "location_code", "violation_cat", "details"),
    partition_by="date",
    not_null=("date", "location_code", "violation_cat", "details", "count"),
    lengths={"location_code": 100, "details": 100},
)

AMBER_TIME_REJECTS = TableSpec(
    "amber_time_rejects",
    (
        ("event_number", "bigint"),
        ("location_code", "string"),
        ("deployment_no", "int"),
        ("violation_date", "timestamp_ntz"),
        ("amber_time", "decimal(5,3)"),
        ("amber_reject_code", "string"),
    ),
    key=("event_number",),
    not_null=("event_number", "deployment_no", "violation_date", "amber_time"),
    lengths={"location_code": 100, "amber_reject_code": 100},
)

REJECTIONS = TableSpec(
    "rejections",
    (
        ("date", "date"),
        ("reject_reason", "string"),
        ("pd_review", "int"),
        ("supervisor_review", "int"),
        ("total", "int"),
    ),
    key=("date", "reject_reason"),
    partition_by="date",
    not_null=("date", "reject_reason"),
    lengths={"reject_reason": 100},
)

FINANCIAL = TableSpec(
    "financial",
    (
        ("journal_entry_no", "string"),
        ("account_no", "string"),
        ("ledger_posting_date", "date"),
        ("legacy_account_no", "string"),
        ("amount", "decimal(12,2)"),
        ("source_journal", "string"),
        ("trx_reference", "string"),
        ("trx_description", "string"),
        ("user_who_posted", "string"),
        ("trx_no", "string"),
        ("vendor_id_or_customer_id", "string"),
        ("vendor_or_customer_name", "string"),
        ("document_no", "string"),
        ("trx_source", "string"),
        ("account_description", "string"),
        ("account_type", "string"),
        ("agency_or_category", "string"),
    ),
    key=("journal_entry_no", "account_no"),
    not_null=("journal_entry_no", "account_no", "ledger_posting_date"),
    lengths={
        "journal_entry_no": 30,
        "account_no": 50,
        "legacy_account_no": 50,
        "source_journal": 50,
        "trx_reference": 50,
        "trx_description": 255,
        "user_who_posted": 50,
        "trx_no": 50,
        "vendor_id_or_customer_id": 50,
        "vendor_or_customer_name": 100,
        "document_no": 50,
        "trx_source": 50,
        "account_description": 255,
        "account_type": 50,
        "agency_or_category": 50,
    },
)

#: Values of the signal feed's other reports, one per row, as text.
SIGNAL_REPORTS = TableSpec(
    "signal_reports",
    tuple((name, "date" if name == "report_date" else "string") for name in (
        "report", "cam_type", "report_date", "location", "item", "measure", "value",
    )),
    key=("report", "cam_type", "report_date", "location", "item", "measure"),
    partition_by="report_date",
    not_null=("report", "cam_type", "report_date", "measure", "value"),
)

WAREHOUSE_TABLES = (
    CAM_LOCATIONS,
    VIOLATION_CATEGORIES,
    TRAFFIC_COUNTS,
    VIOLATIONS,
    AMBER_TIME_REJECTS,
    REJECTIONS,
    FINANCIAL,
)

# The violation category dimension: id and description.
CATEGORY_ROWS: tuple[tuple[int, str], ...] = (
    (0, "Unknown"),
    (1, "In Process"),
    (2, "Non Violations"),
    (3, "Controllable Reject"),
    (4, "Uncontrollable Reject"),
    (5, "Violation Issued"),
)


def category_seed(spark: SparkSession):
    """The six-row category dimension as a DataFrame (a fixed, tiny table)."""
    return spark.createDataFrame(list(CATEGORY_ROWS), VIOLATION_CATEGORIES.struct)
