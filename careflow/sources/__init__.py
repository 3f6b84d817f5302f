"""Readers for the source tables and writers for snapshots, logs and outboxes."""
