"""Runnable jobs, stored caches with incremental refresh and repair, and the SQL surface."""
