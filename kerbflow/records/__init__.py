"""Typed views of the parking operator's data, shared by streaming jobs and batch reports."""
