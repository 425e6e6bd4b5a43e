"""Fraud screening: cardholder lookups, detection rules and patterns, and transaction scoring models."""
