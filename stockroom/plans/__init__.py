"""Atomic, idempotent batch jobs that write to the warehouse."""
