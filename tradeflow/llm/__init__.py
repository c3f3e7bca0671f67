"""Training-data preparation for language models.

Each module holds one operator as a DataFrame -> DataFrame function, with the
helper code that its tasks run; ``jobs`` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
