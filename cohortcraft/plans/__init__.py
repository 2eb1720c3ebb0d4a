"""Jobs: the full refresh, exports, incremental upserts, and one entry per report."""
