"""Analyses beyond the dashboard: capacity by time and geography, markets, licences and ownership."""
