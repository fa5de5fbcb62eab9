"""Column functions shared by the roll-up, reconcile and payload steps."""

from tidemark.functions.scalar import as_key, as_link, is_blank_key, money

__all__ = ["as_key", "as_link", "is_blank_key", "money"]
