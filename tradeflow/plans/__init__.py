"""Complete jobs: each reads a folder of landed tables (and writes where it
must) and returns its result as a DataFrame."""
