"""Text processing: tokenization, word counts and file size rebalancing."""
