"""Readers that parse landed files and API responses into typed DataFrames."""

from pyspark import cloudpickle

from episeries.sources import file_tasks

# Pickle this module by value so it ships with each task and workers do not need the package installed.
cloudpickle.register_pickle_by_value(file_tasks)
