"""Reading and writing feed tables: landed raw members, bronze, exports."""

from feedspark.sources.landed import (
    FEED_KEY,
    LANDING_COLUMNS,
    LINE_KEY,
    MEMBER_COLUMNS,
    TABLES,
    LandedFeeds,
    current_feeds,
    distinct_lines,
    feeds_of,
    member_columns,
    only_feeds,
    read_table,
)

__all__ = [
    "FEED_KEY",
    "LANDING_COLUMNS",
    "LINE_KEY",
    "MEMBER_COLUMNS",
    "TABLES",
    "LandedFeeds",
    "current_feeds",
    "distinct_lines",
    "feeds_of",
    "member_columns",
    "only_feeds",
    "read_table",
]
