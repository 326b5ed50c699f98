"""Data sources and sinks: the publisher, the archive and the warehouse tables."""
