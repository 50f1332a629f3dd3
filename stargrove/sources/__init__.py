"""Readers and writers for input tables, JSON Lines, reports, models and versioned tables."""
