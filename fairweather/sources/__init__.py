"""Storage I/O for input tables, raw documents and warehouse tables."""
