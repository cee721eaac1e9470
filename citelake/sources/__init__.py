"""Data sources and sinks: tables, response bodies, files and the citation service."""
