"""Sync plans and whole sync runs built from the operators."""
