"""Input schemas, readers and output writers."""
