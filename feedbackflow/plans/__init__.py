"""End-to-end jobs. Each public function takes ``(spark, source_dir)``, reads the landed tables
it needs from ``source_dir`` and returns the result DataFrame without collecting it."""
