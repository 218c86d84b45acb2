"""Readers of landed tables, raw snapshot files, manifests and the CI service."""
