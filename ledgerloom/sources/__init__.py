"""Extract sources: files, SQL databases and folders of workbooks."""

from ledgerloom.sources.files import append_extracts, extract

__all__ = ["append_extracts", "extract"]
