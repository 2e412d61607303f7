"""Text corpus preprocessing for language-model training.

Operators take DataFrames with fixed column names: documents have an integer `doc_id` and a `text`
column. Additional columns may have any name. Reporting operators ignore them, while operators that
filter or rewrite documents pass them through. Nothing else in the library imports this package.
"""
