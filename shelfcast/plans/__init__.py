"""Jobs that combine operators with I/O and model training."""
