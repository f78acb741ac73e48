"""Readers and writers for landing files, extracts, warehouse tables and the execution log."""
