"""Named jobs: each takes (spark, root) where ``root`` holds the feed tables, and returns a DataFrame."""
