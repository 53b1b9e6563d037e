"""Data sources and sinks: tables, external stores, poll state and HTTP."""
