"""Structured Streaming versions of the intake and upsert jobs.

Every stream reads a table folder with its fixed schema and writes through
a checkpointed sink, so a stopped stream restarts where it left off.  Two
patterns are used:

* state-store de-duplication (``dropDuplicatesWithinWatermark``) feeding an
  exactly-once Parquet file sink, for the append-only holdings;
* ``foreachBatch`` into a changelog table partitioned by batch id, for
  upserts.  A replayed batch overwrites its own partition, and the current
  table is an order-independent merge over the changelog, so late, repeated
  or re-delivered input never double counts.
"""
