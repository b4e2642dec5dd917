"""Multi-step jobs: warehouse refresh, validation report, incremental loads."""
