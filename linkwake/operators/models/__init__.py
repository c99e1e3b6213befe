"""Models trained on crawl data and posts."""
