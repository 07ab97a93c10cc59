"""Reports on viewing events. Each takes the raw events and applies the cleaning that it needs."""
