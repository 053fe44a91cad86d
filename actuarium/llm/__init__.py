"""Text, vector and URL operators that prepare documents for language-model training.

Each module holds one operator. Operators take DataFrames and return DataFrames;
``jobs`` applies them to the standard tables of a data folder.
"""
