"""Idempotent batch jobs, each of which orchestrates a series of reads and writes."""
