"""Structured Streaming jobs that incrementally update tables as readings, frames and files arrive."""
