"""Structured Streaming forms of the ingest, scoring and hourly jobs.

Each stream reads its table's landed files under a declared schema, keeps a
checkpoint, and is run with ``Trigger.AvailableNow`` (all that has landed,
then stop), so a scheduled run picks up exactly the new files and a restart
continues where the checkpoint left off.
"""
