"""Preparation of language-model training data: identify, deduplicate, score, decontaminate, shard and pack documents."""
