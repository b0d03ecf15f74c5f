"""Sinks for job output: destinations, the dead-letter queue and the checkpoint store."""
