"""Lake and search index maintenance: compaction, backfills and repairs."""
