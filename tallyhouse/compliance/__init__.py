"""Transaction monitoring, alert handling, customer due diligence, consent and privacy."""
