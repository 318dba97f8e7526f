"""Jobs that write: keyed upserts, batch ingest loads and the nightly refresh."""
