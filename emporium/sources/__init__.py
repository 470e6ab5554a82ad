"""Reading, loading, extracting and publishing the raw source tables."""

from emporium.sources.tables import read_order_changes, read_source, read_sources, source_path

__all__ = ["read_order_changes", "read_source", "read_sources", "source_path"]
