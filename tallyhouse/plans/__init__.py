"""Pipelines that orchestrate other jobs: the nightly load, acceptance scenarios and ad-hoc SQL batches."""
