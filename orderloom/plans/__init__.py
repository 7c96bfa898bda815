"""Lazy query plans for the order pipeline: clean, aggregate, geocode, enrich and conform."""
