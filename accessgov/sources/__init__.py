"""I/O for tables, CSV, JSON and YAML files, persisted tables and the shared working directory."""
