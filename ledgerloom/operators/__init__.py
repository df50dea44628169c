"""DataFrame -> DataFrame building blocks of the report jobs."""

from ledgerloom.operators.aggregate import pivot_table, subtotals, summarize, unpivot_table
from ledgerloom.operators.analyze import analyze, run_sql
from ledgerloom.operators.clean import clean_columns, flatten_json, json_field, json_valid
from ledgerloom.operators.dedupe import (
    counted_lines, current_buyers, current_lines, first_delivery, latest_per_key,
)
from ledgerloom.operators.diff import report_diff
from ledgerloom.operators.graph import connected_groups
from ledgerloom.operators.joins import DuplicateKeyError, assert_unique, lookup, match_rows
from ledgerloom.operators.periods import (
    add_calendar, complete_periods, fill_periods, period_start, period_summary, slice_period,
)
from ledgerloom.operators.project import select_rows
from ledgerloom.operators.windows import (
    calendar_moving_sum, number_rows, period_change, running_measure, share_of_total, top_n,
)

__all__ = [
    "pivot_table", "subtotals", "summarize", "unpivot_table", "analyze", "run_sql",
    "clean_columns", "flatten_json", "json_field", "json_valid", "counted_lines",
    "current_buyers", "current_lines", "first_delivery", "latest_per_key", "report_diff",
    "connected_groups", "DuplicateKeyError", "assert_unique", "lookup", "match_rows",
    "add_calendar", "complete_periods", "fill_periods", "period_start", "period_summary",
    "slice_period", "calendar_moving_sum", "number_rows", "period_change", "running_measure",
    "share_of_total", "top_n", "select_rows",
]
