"""Batch jobs that read from an input location and write to an output location."""
