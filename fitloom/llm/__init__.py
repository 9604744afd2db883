"""Operators for preparing language-model training data.

One module per operator; each also holds the job that applies the operator to
a whole stored table. Nothing else in the library imports this subpackage.
"""
