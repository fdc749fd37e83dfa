"""Structured Streaming jobs: progress lives in a checkpoint folder, so a
stopped job resumes where it left off without losing or repeating rows."""
