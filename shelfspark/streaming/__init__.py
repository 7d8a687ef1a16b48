"""Jobs that incrementally update stored results as logs, host samples and loans arrive."""
