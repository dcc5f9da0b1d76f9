"""Forum comment pipelines over JSON Lines input: ingestion, subreddit averages, relative scores and reply trees."""
