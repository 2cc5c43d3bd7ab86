"""Stored tables and multi-step plans: loads, enrichment passes, refresh cycles."""
