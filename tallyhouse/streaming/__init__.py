"""Structured Streaming jobs that ingest from landing directories and keep warehouse tables up to date."""
