"""Structured Streaming jobs.

Stateful jobs run each micro-batch through ``foreachBatch`` and keep their
state as Parquet folders stamped with the micro-batch (epoch) id under one
base folder, next to the query checkpoint.  An epoch only reads folders of
earlier epochs and overwrites its own, so a micro-batch that is re-run after a
failure produces exactly the same output: the jobs are idempotent and
survive lost executors and restarts.
"""
