"""Text-corpus operators for building language-model training data.

Each module holds one operator over a table of documents; ``queries`` applies
them to the ``documents`` table of a folder.  Operators name their id and text
columns as arguments, return the id with their own columns only, and so do not
clash with other columns of the table.
"""
