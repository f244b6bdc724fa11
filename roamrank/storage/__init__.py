"""Shared storage: scratch space, versioned outputs and versioned tables."""
