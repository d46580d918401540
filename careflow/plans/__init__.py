"""Jobs bound to table folders: each takes (spark, tables_path) and returns a DataFrame."""
