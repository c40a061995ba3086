"""Operations for preparing text corpora: quality, language, duplicates, benchmark leaks, tokens.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns
pass through filters untouched and are ignored by reports) and leaves the work
to Spark: models and indexes of a bounded size travel to the tasks, texts do
not travel to the Spark driver.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the tasks whole, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
