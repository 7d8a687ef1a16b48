"""Feed writers for the text formats that downstream consumers expect, and a run log of their output."""
