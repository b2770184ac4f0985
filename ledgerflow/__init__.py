"""ledgerflow: DataFrame jobs for keyed JSON payment event topics.

The package turns landed message topics (key, value, partition, offset,
timestamp) into validated fields, windowed status summaries, changelog
tables and parent/child reconciliations.  Every operator is a
``DataFrame -> DataFrame`` transformation built from Spark SQL
expressions, so Catalyst plans it and the same code serves batch replays
and Structured Streaming.
"""

from ledgerflow.session import configure, work_dir

__all__ = ["configure", "work_dir"]
