"""Structured Streaming jobs that incrementally update tables as responses and rates arrive.

Each job returns the table it maintains.

Rows can arrive days late and must still be processed, so no job sets a watermark. State therefore
grows with the tables, and ``build_session`` configures RocksDB to store it on disk.
"""
