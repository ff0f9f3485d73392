"""Streaming jobs that keep tables up to date until the cutover.

Each ``start_`` function takes streaming DataFrames and a folder, and returns the running query.
When restarted on the same folder, it resumes from its checkpoint with exactly-once semantics.
The ``stream_`` jobs replay a stored table through those queries, as in an initial backfill.

No watermarks are used, because a migration must not drop late data. State therefore grows with
the number of distinct keys, and is stored on disk.
"""
