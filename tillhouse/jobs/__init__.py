"""Full-load jobs: land, ingest, model and register. Each can be rerun without manual cleanup."""
