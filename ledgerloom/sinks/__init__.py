"""Report assembly and workbook delivery."""

from ledgerloom.sinks.report import (
    MANIFEST_SCHEMA, REPORT_SCHEMA, Sheet, build_report, burst_xlsx, deliver, read_delivered,
    read_xlsx, write_xlsx,
)

__all__ = ["MANIFEST_SCHEMA", "REPORT_SCHEMA", "Sheet", "build_report", "burst_xlsx", "deliver",
           "read_delivered", "read_xlsx", "write_xlsx"]
