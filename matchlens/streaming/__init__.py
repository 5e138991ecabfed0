"""Structured Streaming jobs over the crawl feed."""
