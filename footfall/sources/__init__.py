"""Readers and writers for job inputs and outputs."""
