"""Sinks for the data lake, append-only tables, keyed tables and external stores."""
