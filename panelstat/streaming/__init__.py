"""Keeping the profile and the current reports up to date as panel rows arrive."""
