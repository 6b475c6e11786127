"""Distributed algorithms that several jobs need and Spark does not provide."""
