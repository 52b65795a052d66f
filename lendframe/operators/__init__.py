"""Operators that take DataFrames and return DataFrames or fitted parameters, independent of table locations."""
