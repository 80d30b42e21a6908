"""Structured Streaming versions of the loading jobs.

Sinks are ``foreachBatch`` functions whose writes are idempotent (upserts by
key that keep the newer row, appends of rows not yet stored), so a
micro-batch replayed after a failure has no further effect: together with the
query checkpoint this gives an exactly-once effect per delivered row.
"""
