"""Column expressions shared by the scans and transforms."""

from citycams.functions.text import (
    accounting_amount,
    blank_to_null,
    collapse_spaces,
    grouped_integer,
    integer_text,
    leading_location_id,
    split_location_label,
    trim_ws,
    whole_number,
)
from citycams.functions.dates import (
    DATE_FORMATS,
    calendar_spine,
    days_active,
    parse_date,
    parse_report_timestamp,
    parse_timestamp,
)
from citycams.functions.address import DEFAULT_ADDRESS_RULES, standardize_address

__all__ = [
    "DATE_FORMATS",
    "DEFAULT_ADDRESS_RULES",
    "accounting_amount",
    "blank_to_null",
    "calendar_spine",
    "collapse_spaces",
    "days_active",
    "grouped_integer",
    "integer_text",
    "leading_location_id",
    "parse_date",
    "parse_report_timestamp",
    "parse_timestamp",
    "split_location_label",
    "standardize_address",
    "trim_ws",
    "whole_number",
]
