"""DataFrame-to-DataFrame operators: cleaning, recoding, summaries, profiles and reports."""
