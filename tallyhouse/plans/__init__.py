"""The transformations from each raw extract to its warehouse table."""
