"""Training-data preparation: clean, deduplicate, score, mix and pack text for language models."""
