"""Structured Streaming jobs that keep the staged tables and marts current as snapshot files arrive."""
