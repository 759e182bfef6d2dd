"""Structured Streaming jobs that incrementally maintain the results of the nightly batch jobs.

Each job is a class with ``start``, which returns the running query, and ``result``, which reads the stored output.
The jobs reuse the batch operators, so their final output matches the nightly job regardless of micro-batch
boundaries. All state needed to resume a job is stored under its ``output`` folder.
"""
