"""Clean, deduplicate and organize a text corpus for language model training.

All operators follow the same conventions. Any input column may be null, and duplicate rows are
allowed. Operators that add columns preserve all rows and all other columns, and overwrite any
existing column with the same name.
"""
