"""Finance jobs: general ledger, payments, treasury and regulatory reporting."""
