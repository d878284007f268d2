"""Structured Streaming jobs over uploaded sheet rows and upload manifests."""
