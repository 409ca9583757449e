"""Structured Streaming versions of the settlement, daily, product and live
trend jobs, with restart-safe output tables."""
