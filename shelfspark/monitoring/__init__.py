"""Health monitoring for the library system's servers, based on their logs, metrics and background jobs.

Severities are 0 (OK), 1 (warning) and 2 (critical). Log lines are processed by event time, regardless of source file.
"""
