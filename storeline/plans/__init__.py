"""Jobs: read the raw tables of a data folder, run the operators and publish the results.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that publish tables also take an
``out_dir`` (default: a fresh folder under the session's shared output root).
"""
