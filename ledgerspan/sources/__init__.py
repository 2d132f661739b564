"""Sources: landing listings, ready markers, CSV extract lines and files."""
