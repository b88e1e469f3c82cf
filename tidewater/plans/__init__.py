"""Domain jobs: the serving tables, the warehouse star and its analytics, the lake zones."""
