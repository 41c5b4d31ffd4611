"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents with an integer id and a text column
and works on whole texts.  The column-only operators stay in SQL expressions; the
others hand Arrow batches to numpy (:mod:`.textbytes`) while Spark splits, shuffles
and joins the work.
"""

import sys

from pyspark import cloudpickle

# ship these functions to Python workers by value, wherever they run
cloudpickle.register_pickle_by_value(sys.modules[__name__])
