"""Serving layer for the API and dashboard: lookups, charts and KPIs."""
