"""Preparing text and vectors for model training: duplicate removal, filters, language
identification, scoring, mixing and tokenising, all as Spark jobs over ``documents``,
``pages`` and ``embeddings`` tables."""
