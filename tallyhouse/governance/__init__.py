"""Queries over the data catalogue, its lineage graph and the business ontology."""
