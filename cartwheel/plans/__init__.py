"""Multi-step jobs: layered backfill, daily run, incremental landing load, catalog, state merge."""
