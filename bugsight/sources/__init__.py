"""Readers for the metric tables, commit deliveries and raw CSV exports."""
