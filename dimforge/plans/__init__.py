"""The warehouse models and the reports built on them."""
