"""Structured Streaming jobs over questionnaire rows arriving as files in a landing folder."""
