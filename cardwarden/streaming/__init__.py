"""Structured Streaming jobs. Each returns its started query and stores its checkpoint in the warehouse.

Late data is always accepted, so there are no watermarks. Monitors key each write by micro-batch id and file
streams by file path, so replaying a micro-batch after a restart is idempotent.
"""
