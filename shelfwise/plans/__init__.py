"""End-to-end refresh plans: the full layered rebuild and the incremental per-delivery refresh."""
