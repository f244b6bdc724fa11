"""Skew-resistant joins, rankings, ordered scans and iterative algorithms."""
