"""Named jobs.  Each takes ``(spark, tables_dir)``, reads the tables it needs and
returns the result DataFrame; jobs that persist output write below the
session's checkpoint folder and return what they wrote."""
