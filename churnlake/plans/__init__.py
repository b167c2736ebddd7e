"""Composed plans: staging build, gold models, insights, incremental build, change-feed tables, full refresh."""
