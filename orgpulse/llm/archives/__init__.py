"""WARC records, WARC files and a content-addressed archive for them."""
