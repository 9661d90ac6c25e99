"""Structured Streaming jobs with bounded de-duplication state and idempotent per-batch output."""
