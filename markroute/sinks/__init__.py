"""Sinks that append to existing tables or keep job-managed tables up to date."""
