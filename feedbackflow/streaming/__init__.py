"""Structured Streaming jobs that keep the cleaned and counted tables current as rows land."""
