"""Generic building blocks, parameterised by column names: dedup, ordering, history, vault, quality."""
