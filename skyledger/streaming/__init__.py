"""Structured Streaming jobs that keep tables up to date as late and corrected rows arrive.

The latest collection of a record is kept however late it arrives, which rules out watermarks and
``dropDuplicates``. State is therefore stored in Parquet, partitioned by event period, and each
micro-batch rewrites only the affected periods. Every update depends only on the rows seen so far,
so replaying a batch after a failure is idempotent.
"""
