"""Operators that prepare text for language-model training, each over Spark DataFrames."""
