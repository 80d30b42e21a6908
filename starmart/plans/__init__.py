"""Complete jobs and reports. Every public function takes ``(spark, base_dir)``,
reads the landing tables under ``base_dir`` and returns a DataFrame."""
