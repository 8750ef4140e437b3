"""Parking lot traffic reports built from gate activity logs."""
