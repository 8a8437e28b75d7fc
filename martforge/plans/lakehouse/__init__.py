"""Retail lakehouse: bronze/silver/gold medallion with a sales report, a dated SCD2 customer
dimension replayed over daily extracts, and Data Vault hubs, link and satellites."""
