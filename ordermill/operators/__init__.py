"""Reusable DataFrame transformations shared by jobs, reports and streams."""
