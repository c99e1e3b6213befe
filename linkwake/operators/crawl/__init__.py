"""Crawl operators: response validation, fetching, storage maintenance, and frontier and fetch log analysis."""
