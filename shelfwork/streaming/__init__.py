"""Structured Streaming jobs that incrementally update tables and indexes.

Rows can arrive months late and must still be processed, so no job sets a watermark. Each job
checkpoints alongside its output, and restarting it on the same directory neither loses nor
duplicates rows.
"""
