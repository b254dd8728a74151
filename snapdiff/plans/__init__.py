"""Jobs over the document-registry tables, each a function of (spark, folder of tables)."""
