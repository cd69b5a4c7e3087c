"""Service health monitoring: API traffic and latency, scraped metrics, and ingestion."""
