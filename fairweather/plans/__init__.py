"""Batch jobs. Each reads and writes a ``Warehouse``, is safe to rerun after an interruption, and returns a ``Report``."""
