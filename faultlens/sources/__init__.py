"""Readers and writers of the telemetry, ranking and result tables."""
