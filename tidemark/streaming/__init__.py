"""Streaming versions of the roll-up."""
