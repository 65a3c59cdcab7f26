"""Persisted tables that Structured Streaming updates incrementally as source files arrive.

Rows can arrive weeks late and must not be dropped, so no job uses a watermark. Each job keeps a
minimum, a maximum or a set per key, so its result is unaffected by arrival order or
duplicates. This state grows with the number of keys, so it is stored on disk in RocksDB.
"""
