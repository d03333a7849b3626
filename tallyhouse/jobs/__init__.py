"""Batch jobs that write to a warehouse. Each commits atomically and is safe to rerun."""
