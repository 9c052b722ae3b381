"""Properties of the loads that hold for any data."""

from pyspark.sql import functions as F

from citycams.plans import traffic, violations
from citycams.sources.lane_report import COUNT_COLUMNS


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = (rows_of(violations.load_violations(spark, odd)), rows_of(traffic.load_traffic_counts(spark, odd)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = (rows_of(violations.load_violations(spark, odd)), rows_of(traffic.load_traffic_counts(spark, odd)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_lane_rollup_keeps_totals(spark, odd):
    scan = violations.lane_summary_scan(spark, odd).where(F.col("location_code").isNotNull())
    rollup = violations.lane_rollup(spark, odd)
    lane_totals = scan.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNT_COLUMNS]).first()
    rollup_totals = rollup.agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]).first()
    assert tuple(lane_totals) == tuple(rollup_totals)


def test_violation_unpivot_gives_ten_rows_per_rollup_row(spark, odd):
    assert violations.violation_unpivot_job(spark, odd).count() == 10 * violations.lane_rollup(spark, odd).count()


def test_folder_landings_read_like_single_files(spark, sf001):
    import os
    import tempfile

    root = tempfile.mkdtemp(prefix="landing-")
    for name in ("lane_lines", "client_summary_lines"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(root, name))
    assert rows_of(violations.load_violations(spark, root)) == rows_of(violations.load_violations(spark, sf001))
