"""Source data checks across all three source systems: row counts, repeated keys, orphan
foreign keys, missing required values, the shop's declared source tests, and deletes that
follow foreign keys."""
