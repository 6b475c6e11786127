"""Tests for the corpus jobs. All texts, addresses and credentials used here are synthetic."""
