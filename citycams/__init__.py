"""Spark jobs for a city's automated traffic-enforcement reports.

Landed report lines (speed lane TSVs, traffic and officer workbooks, signal-feed
CSV exports, portal pages, report definitions, general-ledger exports) are typed,
cleaned, reshaped and loaded into a star schema of cameras, violation
categories, traffic counts, violations, amber-time rejects, reject reasons and
finances.  Every job is a lazy DataFrame plan; writing is done by
:mod:`citycams.sinks.warehouse`.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
