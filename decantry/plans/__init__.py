"""Migration jobs for a registry of vehicles and traffic fines.

Each job takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame. Output is written
to the directories given in the options, or to a new one under the session's shared directory.
"""
