"""Raw readers and the stored-table directory."""

from staylens.sources.raw import (
    RAW_SCHEMAS,
    raw_calendar,
    raw_hosts,
    raw_listings,
    raw_reviews,
    read_source,
)
from staylens.sources.store import TableNotBuiltError, TableStore, publish_view

__all__ = [
    "RAW_SCHEMAS",
    "TableNotBuiltError",
    "TableStore",
    "publish_view",
    "raw_calendar",
    "raw_hosts",
    "raw_listings",
    "raw_reviews",
    "read_source",
]
