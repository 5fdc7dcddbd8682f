"""Keeping the current-requests table, watchlist and KPIs up to date from arriving snapshots."""
