"""DataFrame transformations that turn extracts into trips, and trips into boards and profiles."""
