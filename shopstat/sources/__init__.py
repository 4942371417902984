"""Table readers and writers: declared schemas, JSON, delimited text, the purchase feed."""
