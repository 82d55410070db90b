"""Reports on documentation, tags and lineage."""
