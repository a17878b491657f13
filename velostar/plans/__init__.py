"""End-to-end jobs over a data folder of landed tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
load tables write them under a fresh folder in the session's checkpoint
root and return what they wrote, read back.
"""
