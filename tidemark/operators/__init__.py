"""Batch operators over the warehouse tables."""
