"""Daily, all-time, weekly and stock extracts that a library sends to collection-analysis services."""
