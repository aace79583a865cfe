"""DataFrame operators: cleaning, lookups and joins, statistics, reshaping, text and models."""
