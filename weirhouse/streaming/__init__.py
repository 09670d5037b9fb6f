"""Structured Streaming jobs. Each resumes from its checkpoint without producing duplicates."""
