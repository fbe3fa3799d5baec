"""Building blocks of a training-data pipeline over a table of documents.

Each module holds one operator: web archives, language mixtures, quality scores, exact and
near duplicates, secrets, source mixing, token counts, packing, nearest neighbours, resampling towards
target texts, vector codes and personal data.
``queries`` applies each of them to the stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers are sent with their code, so workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
