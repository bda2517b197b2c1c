"""Joins, ordered scans and graph traversals that stay parallel under heavy key skew."""
