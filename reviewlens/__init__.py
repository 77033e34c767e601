"""Review analytics on Spark: ingest, word, score and shared-reviewer reports over review exports."""
