"""Warehouse tables and reports, each defined as a DataFrame transformation."""
