"""Operators that turn raw web text into training data for language models.

Each module holds one operator as DataFrame functions with their own
parameters, and one short query over a folder of tables that applies it with
production settings.
"""
