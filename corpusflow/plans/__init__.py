"""Plans: the named jobs, each reading the input tables of a data folder.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame; the data
folder holds one Parquet table per input (see ``corpusflow.schemas.INPUTS``).
"""
