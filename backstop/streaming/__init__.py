"""The transaction feed: parsing, ingest as a stream, and views over it."""
