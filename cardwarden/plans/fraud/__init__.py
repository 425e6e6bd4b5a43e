"""Plans for rule-based and pattern-based transaction screening."""
