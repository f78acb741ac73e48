"""Analytics on the star schema: reports, dashboard datasets, summaries, KPIs, models and job monitoring."""
