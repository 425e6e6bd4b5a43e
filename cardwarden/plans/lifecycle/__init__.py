"""Plans for the warehouse lifecycle across runs: late-arriving files, handovers, archiving, retractions and cleanup."""
