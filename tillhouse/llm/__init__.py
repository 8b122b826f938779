"""Prepare text corpora for language-model training.

Each operator takes DataFrames, returns a DataFrame and reads only the specified columns, so extra
columns never cause name conflicts. ``queries`` applies the operators to a folder of tables. This
package depends on the library's shared helpers, which do not depend on it.
"""
