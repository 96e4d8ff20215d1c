"""Column helpers and the per-file syntax fact pass."""
