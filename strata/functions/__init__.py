"""Column expressions: numeric helpers, keyword rules, list and tag parsing, text normalisation."""
