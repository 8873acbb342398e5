"""Page analytics: views, transitions and PageRank."""
