"""Jobs over the match tables; each public job takes ``(spark, folder)``."""
