"""Named jobs over an input folder, each a function of ``(spark, tables_dir)``."""
