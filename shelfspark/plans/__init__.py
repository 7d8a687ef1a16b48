"""Ready-to-run jobs. Each takes a session, a folder of tables and a site's settings, and returns its result.

They are what the command line runs. To compose jobs in code, use the functions that they call.
"""
