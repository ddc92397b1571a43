"""Preparation of text corpora for language-model training.

Each module holds one operator as plain functions over DataFrames; ``queries``
applies them to the ``documents``, ``pages``, ``labels`` and ``benchmark``
tables of a folder.
"""

import sys

from pyspark import cloudpickle

# What runs in tasks travels there with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
