"""Preparation of text corpora for language-model training: filtering, de-duplication,
fingerprints, private data, tokenising, packing and sharding, each as Spark jobs."""
