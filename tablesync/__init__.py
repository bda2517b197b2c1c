"""Validate, publish and reconcile a fleet of database tables with Spark."""

__version__ = "0.1.0"
