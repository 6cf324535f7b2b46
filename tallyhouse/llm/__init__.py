"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Documents are rows with `doc_id` and `text` columns. Operators that return documents pass all other columns through,
and added columns overwrite existing ones of the same name. `queries` applies each operator to a corpus directory.
"""
