"""Jobs that compose the operators into stored tables, marts and models."""
