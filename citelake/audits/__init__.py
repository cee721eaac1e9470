"""Pipeline audits covering requests, delivered records, and rows dropped or changed by a load."""
