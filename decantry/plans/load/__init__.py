"""The mapping from the flat extract to the relational target, and the jobs that load it."""
