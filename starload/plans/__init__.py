"""Jobs over the e-commerce star; each job function takes (spark, source_dir)."""
