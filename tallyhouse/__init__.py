"""Load a bank's inconsistent extracts into an audited star schema and analyse it with Spark."""

__version__ = "0.1.0"
