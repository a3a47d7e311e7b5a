"""Readers of the input tables and of raw CSV deliveries."""
