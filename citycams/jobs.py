"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citycams.plans import (
    amber,
    analytics,
    cameras,
    cleaning,
    ledger,
    officers,
    outcomes,
    reports,
    reviews,
    traffic,
    violations,
    warehouse_jobs,
)
from citycams.streaming import loads as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "lane_summary_scan": violations.lane_summary_scan,
    "lane_rollup": violations.lane_rollup,
    "violation_unpivot": violations.violation_unpivot_job,
    "violation_conform": warehouse_jobs.violation_conform,
    "load_violations": warehouse_jobs.store_violations,
    "daily_outcome_summary": violations.daily_outcome_summary,
    "traffic_matrix_scan": traffic.traffic_matrix_scan,
    "traffic_unpivot": traffic.traffic_unpivot,
    "traffic_conform": traffic.traffic_conform,
    "union_feeds": traffic.union_feeds,
    "load_traffic_counts": warehouse_jobs.store_traffic_counts,
    "traffic_feed_conflicts": traffic.traffic_feed_conflicts,
    "union_daily_snapshots": traffic.union_daily_snapshots,
    "report_traffic_by_location": traffic.report_traffic_by_location,
    "camera_activity_span": traffic.camera_activity_span,
    "camera_coverage_gaps": traffic.camera_coverage_gaps,
    "issued_per_thousand_vehicles": traffic.issued_per_thousand_vehicles,
    "amber_conform": amber.amber_conform,
    "load_amber_rejects": warehouse_jobs.store_amber_rejects,
    "schema_conformance": warehouse_jobs.schema_conformance,
    "report_amber_rejects": amber.report_amber_rejects,
    "amber_time_by_location": amber.amber_time_by_location,
    "approx_amber_quantiles": amber.approx_amber_quantiles,
    "approx_distinct_events": amber.approx_distinct_events,
    "accounting_amount": ledger.accounting_amount_job,
    "ledger_scan": ledger.ledger_scan,
    "ledger_by_program": ledger.ledger_by_program,
    "ledger_conform": ledger.ledger_conform,
    "load_financials": warehouse_jobs.store_financials,
    "ledger_monthly_by_program": ledger.ledger_monthly_by_program,
    "ledger_reversals": ledger.ledger_reversals,
    "approval_rollup": reviews.approval_rollup,
    "parse_report_dates": reviews.parse_report_dates,
    "review_status_mix": reviews.review_status_mix,
    "missing_dates": reviews.missing_dates,
    "review_delays": reviews.review_delays,
    "late_landings": reviews.late_landings,
    "officer_action_scan": officers.officer_action_scan,
    "officer_acceptance": officers.officer_acceptance,
    "reject_reason_scan": officers.reject_reason_scan,
    "rejection_conform": officers.rejection_conform,
    "load_rejections": warehouse_jobs.store_rejections,
    "reject_reason_weekly": officers.reject_reason_weekly,
    "report_csv_scan": reports.report_csv_scan,
    "report_approval_queue": reports.report_approval_queue,
    "report_expired": reports.report_expired,
    "report_in_vs_out": reports.report_in_vs_out,
    "report_issued_by_location": reports.report_issued_by_location,
    "report_self_test": reports.report_self_test,
    "report_turn_type": reports.report_turn_type,
    "report_pending_approval": reports.report_pending_approval,
    "union_camera_types": reports.union_camera_types,
    "report_client_summary": reports.report_client_summary,
    "camera_page_extract": cameras.camera_page_extract,
    "overheight_camera_list": cameras.overheight_camera_list,
    "deployment_extract": cameras.deployment_extract,
    "deployment_range_filter": cameras.deployment_range_filter,
    "deployment_coverage": cameras.deployment_coverage,
    "deployment_officer_summary": cameras.deployment_officer_summary,
    "report_parameter_scan": cameras.report_parameter_scan,
    "speed_camera_list": cameras.speed_camera_list,
    "location_lookup": cameras.location_lookup,
    "standardize_address": cameras.standardize_address,
    "geocode_join": cameras.geocode_join,
    "address_match": cameras.address_match,
    "address_as_of": traffic.address_as_of,
    "deployment_clashes": cameras.deployment_clashes,
    "outcome_deltas": outcomes.outcome_deltas,
    "outcome_totals": outcomes.outcome_totals,
    "camera_neighbours": cameras.camera_neighbours,
    "camera_history": cameras.camera_history,
    "signal_camera_rows": cameras.signal_camera_rows,
    "speed_camera_rows": cameras.speed_camera_rows,
    "load_cam_locations": warehouse_jobs.store_cameras,
    "orphan_locations": cameras.orphan_locations,
    "foreign_key_check": cameras.foreign_key_check,
    "top_locations_by_issued": analytics.top_locations_by_issued,
    "violation_anomaly_flags": analytics.violation_anomaly_flags,
    "lane_distribution": analytics.lane_distribution,
    "traffic_level_shifts": traffic.traffic_level_shifts,
    "traffic_count_forecast": analytics.traffic_count_forecast,
    "camera_build_gate": warehouse_jobs.camera_build_gate,
    "load_program_financials": warehouse_jobs.load_program_financials,
    "load_signal_reports": warehouse_jobs.load_signal_reports,
    "ledger_reconciliation": analytics.ledger_reconciliation,
    "deployment_violation_overlap": analytics.deployment_violation_overlap,
    "camera_scorecard": analytics.camera_scorecard,
    "scheduled_loads": warehouse_jobs.scheduled_loads,
    "keyed_upsert": warehouse_jobs.keyed_upsert,
    "violation_categories": warehouse_jobs.violation_categories,
    "refresh_warehouse": warehouse_jobs.refresh_warehouse,
    "quarantine_summary": warehouse_jobs.quarantine_summary,
    "jdbc_roundtrip": warehouse_jobs.jdbc_roundtrip,
    "warehouse_export_sql": warehouse_jobs.warehouse_export_sql,
    "trim_strings": cleaning.trim_strings,
    "grouped_integer": cleaning.grouped_integer,
    "leading_location_id": cleaning.leading_location_id,
    "split_location_label": cleaning.split_location_label,
    "days_active": cleaning.days_active,
    "calendar_spine": cleaning.calendar_spine,
    "stream_violation_load": streams.stream_violation_load,
    "stream_amber_rejects": streams.stream_amber_rejects,
    "stream_amber_sessions": streams.stream_amber_sessions,
    "stream_review_rollup": streams.stream_review_rollup,
}
