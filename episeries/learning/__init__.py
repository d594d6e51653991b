"""Data-parallel training and scoring of the recurrent forecasting models."""

from pyspark import cloudpickle

from episeries.learning import network

# These two modules are the only Python code that runs on executors. Pickling them by value ships them with
# each task, so this package does not need to be installed on the workers.
cloudpickle.register_pickle_by_value(network)
