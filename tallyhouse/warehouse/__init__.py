"""The star schema: staging, dimensions and their history, facts and marts."""
