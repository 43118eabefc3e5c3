"""DataFrame operators: checks, comparisons, profiles, duplicates, hierarchies."""
