"""Generic DataFrame operators with no domain logic for vehicles or fines."""
