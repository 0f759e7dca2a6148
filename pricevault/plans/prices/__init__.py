"""Price analytics over the fact table: indexes, trends, rankings and revaluation."""
