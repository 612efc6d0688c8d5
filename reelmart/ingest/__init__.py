"""Crawl ingestion: request planning, response processing and exports."""
