"""Collection and usage analytics beyond the standard reports."""
