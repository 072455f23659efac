"""Operators that prepare training text: identification, de-duplication, mixing, packing.

Every operator takes DataFrames and column names and returns a DataFrame.
``ordermill.llm.queries`` binds them to the tables of a data folder.
"""
