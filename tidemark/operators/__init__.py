"""DataFrame operators of the roll-up, reconcile and upsert steps."""
