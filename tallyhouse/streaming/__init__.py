"""Structured Streaming jobs that keep stored tables up to date.

Banking feeds can deliver rows months late and none may be dropped, so no job sets a watermark.
Per-event state is stored in Parquet tables rather than in the executors' state store.
"""
