"""Named jobs as functions of (spark, table folder), with SQL statements of their results."""
