"""Jobs and queries over a folder of input tables.

Each public function here takes ``(spark, data_dir, **parameters)`` and
returns a DataFrame built lazily from the raw tables; ``run_*`` functions
additionally write their outputs.
"""
