"""Batch jobs for the message logs: publishing, decoding and health checks."""
