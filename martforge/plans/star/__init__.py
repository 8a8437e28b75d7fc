"""Sales star schema: client, product and date dimensions with surrogate keys, the sales fact,
its guarded warehouse load, and the OLAP reports read from it."""
