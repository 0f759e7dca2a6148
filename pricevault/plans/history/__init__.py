"""Query and repair SCD Type 2 history: point-in-time snapshots, change feeds, price timelines and repairs."""
