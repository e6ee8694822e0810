"""DataFrame-to-DataFrame operators: staging, models, marts, checks, requests."""
