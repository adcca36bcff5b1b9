"""DataFrame-to-DataFrame operators: lake builders, summaries, checks and analytics."""
