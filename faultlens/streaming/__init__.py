"""Structured Streaming jobs: ingest, daily energy, bucket means and control states.

Every job writes through ``foreachBatch`` into a folder per micro-batch (``batch=<id>``) with
overwrite, so a batch replayed after a failure replaces its own output: together with the
query's checkpoint this gives exactly-once results. Repeated deliveries are found by looking up the
runs' stored rows, so no query keeps state of its own. Sums are written as each batch's own share and
added up by readers; control states are restated from the earliest new row, and readers take the
latest batch's.
"""
