"""Data sources and sinks: input tables, CSV folders, replayed streams and the warehouse."""
