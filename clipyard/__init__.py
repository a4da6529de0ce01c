"""Video-channel analytics on Spark.

Landed API pages and JSON snapshots become typed staging and core video tables,
checked against data-quality rules and summarised by reporting queries, in
batch or incrementally with Structured Streaming.
"""

from clipyard.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
