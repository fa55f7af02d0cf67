"""Text-corpus operators for training data: fingerprints, licences, quality, duplicates, languages, mixing, tokens."""
