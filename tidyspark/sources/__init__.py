"""Reading raw inputs and publishing output tables."""
