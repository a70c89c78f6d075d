"""Preparing training text: tokens, languages, toxicity, secrets, duplicates and packed output."""
