"""Inputs and outputs: broker records, stored tables, sinks and fetchers."""
