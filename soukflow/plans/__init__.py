"""Whole jobs over a folder of input tables.

Each function takes the session and the folder holding ``live_lines``,
``legacy_records``, ``fx_rates`` and ``field_aliases`` and returns the job's
result as a DataFrame.  They compose the operators, and store what they land
below the folder that ``spark.checkpoint.dir`` names.
"""
