"""Reading sources and landing bronze files, table replacement and load marks."""
