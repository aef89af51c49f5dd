"""Prepare text, web pages, chats and embeddings as training data for language models.

The rest of the library does not depend on this package. `tallyhouse.llm.queries` applies each
operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
