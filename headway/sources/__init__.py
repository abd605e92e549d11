"""Readers and writers for the landed inputs and the job outputs."""
