"""Warehouse batch jobs. Each reads stored state, writes tables and is safe to rerun."""
