"""Indicator jobs.  Each public function of a plan module takes
``(spark, base_dir)``, reads the raw tables under ``base_dir`` and returns the
published DataFrame; the pure building blocks take DataFrames."""
