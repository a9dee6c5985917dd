"""Jobs over stored tables: each takes ``(spark, root)``, reads the tables it needs from
``root`` with explicit schemas, and returns its result as a DataFrame."""
