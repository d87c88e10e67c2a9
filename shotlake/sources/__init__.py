"""Readers for raw inputs (manifests, archives, CSV files, feed responses) and table storage."""
