"""DataFrame operators: cleaning, audits, profiles, ranking and models."""
