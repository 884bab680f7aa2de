"""Plans: the silver and gold pipelines, reports, checks and layer jobs."""
