"""Data sources and sinks: file listings, file readers, stored tables and exports."""
