"""DataFrame operators: enrichment, cleaning, counting, statistics and more."""
