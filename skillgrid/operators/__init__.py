"""DataFrame operators: shaping, ranking, checks, repairs and analytics."""
