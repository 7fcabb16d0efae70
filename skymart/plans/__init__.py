"""Batch jobs that read their input, write tables and publish them atomically."""
