"""Incremental jobs on Structured Streaming.

Each call processes all data that has arrived since the last call with the same ``output_dir``, then stops and
returns the stored result. The result is independent of batch boundaries, arrival order and restarts.
``files_per_batch`` limits a micro-batch by file count instead of total size.

Rows can arrive months late and must still be processed, so no job sets a watermark. Streaming state is kept in
Spark's RocksDB state store, where a batch looks up only its own keys; see ``state``. Queryable results are written to
stored tables, and a batch that upserts into one reads only the affected partitions.
"""
