"""Generic DataFrame operators: keys and columns are arguments, no domain knowledge."""
