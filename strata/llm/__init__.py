"""Operations for preparing language-model training data on Spark.

Each module holds one operator as functions from DataFrame to DataFrame;
``jobs`` applies them to the tables of a folder.
"""
