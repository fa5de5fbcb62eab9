"""Ways to apply a sync plan: to a table snapshot, or as batches sent to a record API."""
