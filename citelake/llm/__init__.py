"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Each operator takes DataFrames and has a
``(spark, data_dir)`` entry point that applies it to a table in the data folder.
"""

from citelake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
