"""Preparation of text corpora for training language models: deduplication,
filtering, scoring, search, extraction, mixing and packing as Spark jobs."""
