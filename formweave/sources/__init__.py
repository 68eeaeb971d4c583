"""Reading the corpus and writing results."""
