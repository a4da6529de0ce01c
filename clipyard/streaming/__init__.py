"""Structured Streaming jobs over a landing folder of snapshot-record files.

The file source delivers landed files in modification-time order, which is
landing order.  Each micro-batch is folded into result tables with ordinary
DataFrame operations (``foreachBatch``): the tables are the state, and every
batch commits them under a version named after its batch id, so a restart
resumes after the last committed batch and a replayed batch changes nothing.
"""
