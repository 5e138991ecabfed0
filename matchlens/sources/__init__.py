"""Scans and sinks: the stored collection, the crawl feed, requests, accounts, models."""
