"""Metrics for the dashboard pages. Rendering is left to a front end."""
