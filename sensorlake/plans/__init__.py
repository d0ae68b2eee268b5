"""Pipeline orchestration across layers: daily runs, backfills, catch-ups and restarts."""
