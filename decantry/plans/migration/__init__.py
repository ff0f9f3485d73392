"""End-to-end migrations from source tables or files to a reconciled target."""
