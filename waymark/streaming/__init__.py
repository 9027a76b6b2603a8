"""Structured Streaming jobs. No watermarks are used, since events may arrive weeks late and must not be dropped."""
