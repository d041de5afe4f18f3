"""End-to-end jobs and reports over a folder of input tables.

Each public function takes a SparkSession and the folder that holds the
input tables and returns a DataFrame; longer jobs also write their outputs
and return every report they produce.
"""
