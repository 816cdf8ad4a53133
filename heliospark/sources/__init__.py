"""Data sources and sinks: API clients, response formats, the archive and the stores."""
