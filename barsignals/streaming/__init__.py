"""Streaming jobs that incrementally update tables as bars and results arrive.

Rows may arrive out of order, duplicated or years late, and none may be dropped. That rules out watermarks,
and without them Spark's state store would grow without bound. These jobs keep their state in partitioned
tables instead, and each micro-batch reads only the partitions it affects.
"""
