"""Readers and writers for input tables, landing directories, warehouse tables and CSV exports."""
