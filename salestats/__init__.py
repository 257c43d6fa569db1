"""salestats: statistical analysis of sales-line tables on Apache Spark.

Every operator takes and returns Spark DataFrames.  Operators accept an
optional ``by`` tuple of grouping columns: with ``by=()`` they answer for the
whole table, otherwise they give one answer per store, channel or any other
key, using the same distributed plan.
"""

from salestats.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
