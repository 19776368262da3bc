"""End-to-end jobs that compose operators, tables and streams and are safe to rerun."""
