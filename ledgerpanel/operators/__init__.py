"""Generic DataFrame operators for panel data (entities over time), with no bank-specific logic."""
