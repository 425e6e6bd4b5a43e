"""Plans for approximate aggregation, link analysis and machine learning."""
