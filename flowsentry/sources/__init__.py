"""Readers for flow tables, raw CSV lines and the flow message log."""
