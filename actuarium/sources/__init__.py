"""Reading raw sources and writing marts."""

from actuarium.sources.raw import load_raw_sources, read_csv, read_source, read_sources
from actuarium.sources.sinks import publish_view, read_current, write_csv, write_mart

__all__ = [
    "load_raw_sources",
    "publish_view",
    "read_csv",
    "read_current",
    "read_source",
    "read_sources",
    "write_csv",
    "write_mart",
]
