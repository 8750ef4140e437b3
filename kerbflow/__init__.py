"""Parking-lot data jobs for Apache Spark: change data capture, streaming, audits, reports and models."""

from kerbflow.session import configure, new_session

__all__ = ["configure", "new_session"]
