"""Readers for the warehouse tables and the hourly archive, and file sinks."""
