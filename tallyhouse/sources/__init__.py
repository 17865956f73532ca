"""Readers and writers: raw inputs, warehouse tables, flat files, databases and web services."""
