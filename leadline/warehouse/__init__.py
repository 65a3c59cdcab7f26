"""Cleaned extracts of the warehouse tables: the current state of orders, batches, shipments and bills."""
