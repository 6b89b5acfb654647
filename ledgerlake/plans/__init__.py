"""Whole jobs: the full refresh, the change-gated refresh, incremental serving updates and
backfills, composed from the operators over a layer store."""
