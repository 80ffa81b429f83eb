"""Operations on text corpora for language-model training data.

Each module holds one operator: a general function over DataFrames, and the
job that applies it to the tables of a data folder.
"""
