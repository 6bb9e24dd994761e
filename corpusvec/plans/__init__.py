"""End-to-end jobs composed from the operators, and their configuration."""
