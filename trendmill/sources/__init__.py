"""Readers and writers for the feed, item, trend and resource tables."""

from trendmill.sources.tables import (Tables, read_table, read_table_stream,
                                      table_path)

__all__ = ["Tables", "read_table", "read_table_stream", "table_path"]
