"""Whole jobs over a data folder; each public function takes ``(spark, data_dir)``."""
