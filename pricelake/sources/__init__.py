"""Ingestion of the publisher's files into bronze: fetching, fingerprinting, reading and incremental loading."""
