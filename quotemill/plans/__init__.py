"""Batch jobs that read input, apply operators, write output and report the results."""
