"""Readers and writers: landed tables, catalog replies, feed frames, the
trade topic, store indices and training CSV files."""
