"""Incremental loads that keep tables up to date between full refreshes."""
