"""The pricing dashboard: filters, KPI cards, bar charts, the price trend and roll-ups."""
