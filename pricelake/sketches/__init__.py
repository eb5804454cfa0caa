"""Approximate queries backed by mergeable sketches whose size is independent of data volume."""
