"""Structured Streaming jobs over the impression logs.

Every job reads the logs as file streams with declared schemas and writes through
``foreachBatch`` into folders keyed by micro-batch id. A micro-batch replayed after a
failure overwrites its own folder, and the checkpoint records which batches committed, so
a restart neither loses nor repeats rows. Repeated deliveries are removed by an anti-join
with the rows already written: the output table is the deduplication
state, and no row is dropped for being late.
"""
