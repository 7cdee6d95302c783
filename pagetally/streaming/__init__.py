"""Structured Streaming jobs: the incremental forms of the link and title jobs.

Sources are folders of Parquet files that arrive over time (one file per delivery, in
arrival order). State lives in Spark's state store under the query's checkpoint, so a
stopped query restarts where it left off. Sinks are written per micro-batch into a
folder named by the batch id: a batch replayed after a failure overwrites its own folder,
which makes every sink exactly-once.
"""
