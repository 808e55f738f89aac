"""Data sources and sinks: files, landing zone feeds and warehouse tables."""
