"""General-ledger exports of the camera programmes: the financial fact.

Ledger lines are selected by programme through account lists; an account
shared by two programmes arrives in both exports but is loaded once per
(journal entry, account).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citycams.functions.dates import SLASH_DATE, parse_date
from citycams.functions.text import accounting_amount, trim_ws
from citycams.operators.dedup import distinct_lines
from citycams.operators.reversals import cancelling_pairs
from citycams.plans.common import TableLoad, quarantine_rows, version
from citycams.schemas import FINANCIAL
from citycams.sources.landing import landed

# Ledger accounts of each camera programme (legacy account numbers without
# dashes): over-height, red-light and speed.  One account is shared by the
# red-light and speed programmes.
PROGRAM_ACCOUNTS: tuple[tuple[str, str], ...] = (
    ("OH", "10010000002030794100403752"),
    ("RL", "A00119120300000"),
    ("RL", "A00119220300000"),
    ("RL", "100169700600351"),
    ("RL", "100169700600325"),
    ("SC", "A00119320300000"),
    ("SC", "100169700600351"),
    ("SC", "100169701300325"),
)

EXPORT_COLUMNS = (
    "journal_entry_no", "ledger_posting_date", "account_no", "legacy_account_no", "amount",
    "source_journal", "trx_reference", "trx_description", "user_who_posted", "trx_no",
    "vendor_id_or_customer_id", "vendor_or_customer_name", "document_no", "trx_source",
    "account_description", "account_type", "agency_or_category",
)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return landed(spark, root, "ledger_lines")


def program_accounts(spark: SparkSession, accounts: tuple[tuple[str, str], ...] = PROGRAM_ACCOUNTS) -> DataFrame:
    """(program, account) pairs: a fixed list of a few rows, safe to broadcast."""
    return F.broadcast(spark.createDataFrame(list(accounts), "program string, account string"))


def account_key(c: str = "legacy_account_no"):
    """Legacy account number without dashes and surrounding blanks."""
    return trim_ws(F.regexp_replace(F.col(c), "-", ""))


def typed_ledger(lines: DataFrame) -> DataFrame:
    """All 17 export columns trimmed; posting date and amount typed."""
    cols = {c: trim_ws(c) for c in EXPORT_COLUMNS}
    cols["ledger_posting_date"] = parse_date(trim_ws("ledger_posting_date"), SLASH_DATE)
    cols["amount"] = accounting_amount("amount")
    return lines.select("source_file", "line_no", "landed_at", *[v.alias(k) for k, v in cols.items()])


def ledger_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger line cleaned and typed (repeated lines stay repeated)."""
    return typed_ledger(_ledger(spark, root)).select(
        "source_file", "line_no", "journal_entry_no", "ledger_posting_date", "account_no",
        "legacy_account_no", "amount", "trx_description", "vendor_or_customer_name",
        "document_no", "account_description", "account_type",
    )


def accounting_amount_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger amount in accounting notation as a signed decimal."""
    return _ledger(spark, root).select(
        "source_file", "line_no", F.col("amount").alias("raw"), accounting_amount("amount").alias("amount")
    )


def ledger_by_program(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines per programme whose account list holds their account."""
    lines = _ledger(spark, root).select(
        "source_file", "line_no", "journal_entry_no", "account_no", account_key().alias("account")
    )
    matched = lines.join(program_accounts(spark), "account")
    return distinct_lines(matched, ("program", "source_file", "line_no")).select(
        "program", "source_file", "line_no", "journal_entry_no", "account_no"
    )


def ledger_conform(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines renamed and typed as the financial table's columns."""
    return typed_ledger(_ledger(spark, root)).select("source_file", "line_no", *FINANCIAL.column_names)


def financial_rows(
    lines: DataFrame, spark: SparkSession, program: str | None = None, complete: bool = False
) -> TableLoad:
    """Ledger lines of all programmes or one, the latest landing winning a key.

    Lines of one journal entry and account share a key and replace each other.  Lines
    without a key, a readable posting date or a readable amount are reported, and with
    ``complete`` they take no part in the choice.
    """
    chosen = tuple(pair for pair in PROGRAM_ACCOUNTS if program in (None, pair[0]))
    if not chosen:
        raise ValueError(f"unknown camera programme: {program}")
    accounts = program_accounts(spark, chosen).select("account").distinct()
    selected = lines.join(F.broadcast(accounts), account_key() == F.col("account"), "left_semi")
    typed = typed_ledger(selected)
    reason = (
        F.when(F.col("journal_entry_no").isNull(), F.lit("no_journal_entry"))
        .when(F.col("account_no").isNull(), F.lit("no_account"))
        .when(F.col("ledger_posting_date").isNull(), F.lit("bad_posting_date"))
        .when(F.col("amount").isNull(), F.lit("bad_amount"))
    )
    return TableLoad(
        FINANCIAL,
        (typed.where(reason.isNull()) if complete else typed).select(*FINANCIAL.column_names, version()),
        quarantine_rows(typed, "ledger_lines", reason, day=F.col("ledger_posting_date"), keep=("legacy_account_no",)),
        [typed],
        account_key(),
    )


def financial_load(
    spark: SparkSession, root: str, program: str | None = None, complete: bool = False
) -> TableLoad:
    """All landed ledger lines of the camera programmes, or of one."""
    return financial_rows(_ledger(spark, root), spark, program, complete)


def by_program(rows: DataFrame, program: str | None = None) -> DataFrame:
    """Financial rows once per camera programme whose accounts hold them."""
    chosen = program_accounts(rows.sparkSession, tuple(p for p in PROGRAM_ACCOUNTS if program in (None, p[0])))
    return rows.join(chosen, account_key() == F.col("account"))


def load_financials(spark: SparkSession, root: str) -> DataFrame:
    """The financial fact: one row per journal entry and account."""
    return financial_load(spark, root).rows


def ledger_reversals(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries paired with those that cancel them, so that only open amounts are left."""
    rows = financial_load(spark, root, complete=True).rows
    entries = rows.select(
        "account_no", F.col("journal_entry_no").alias("entry"), F.col("ledger_posting_date").alias("date"), "amount"
    )
    pairs = cancelling_pairs(entries)
    return pairs.withColumn("amount", F.col("amount").cast("decimal(12,2)"))


def ledger_monthly_by_program(spark: SparkSession, root: str) -> DataFrame:
    """Net amount and entries per programme, account and posting month."""
    rows = load_financials(spark, root)
    return (
        by_program(rows)
        .groupBy("program", "account_no", F.trunc("ledger_posting_date", "MM").alias("month"))
        .agg(
            F.sum("amount").cast("decimal(14,2)").alias("amount"),
            F.count(F.lit(1)).alias("entries"),
        )
    )
