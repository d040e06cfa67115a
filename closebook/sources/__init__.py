"""Data sources and sinks: extracts, the landing area and warehouse tables."""
