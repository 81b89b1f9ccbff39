"""Named jobs: each reads the source tables below a base folder, runs the
operators and returns the result DataFrame, writing the stages it owns."""
