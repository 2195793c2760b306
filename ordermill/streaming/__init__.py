"""Structured Streaming jobs that process incoming files and lines.

Late data is never dropped, so there are no watermarks and state grows with the number of line keys. State is
partitioned by key and stored in RocksDB, on disk rather than on the heap.
"""
