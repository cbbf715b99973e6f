"""Named jobs: each reads a data folder's tables and returns its result."""
