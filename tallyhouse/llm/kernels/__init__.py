"""Kernels that process a bounded batch of rows within a single task. They do not depend on Spark."""
