"""Jobs over a data folder: one function of (spark, folder) per published table."""
