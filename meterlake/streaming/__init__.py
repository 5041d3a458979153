"""Structured Streaming jobs that keep the trip tables and reports current as
monthly trip files arrive."""
