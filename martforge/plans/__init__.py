"""Domain jobs: shop (e-commerce marts), hospital (stays and stocks), lakehouse (retail
medallion, SCD2 and Data Vault) and star (sales star schema and OLAP reports)."""
