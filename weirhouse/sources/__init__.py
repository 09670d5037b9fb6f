"""Data sources and sinks: topics, HTTP services, dumps and warehouse tables."""
