"""Structured Streaming jobs that update tables as log files arrive.

Events can arrive weeks late, and some are dated a year in the future. A watermark would drop the
former and be advanced too far by the latter, so these jobs do not use one. Each job stores its
state in tables or in RocksDB, and applies every micro-batch exactly once across restarts.
"""
