"""Ingestion and export jobs for logs, API responses, flat files and databases."""
