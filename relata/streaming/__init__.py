"""Continuous jobs over the employee change feed."""
