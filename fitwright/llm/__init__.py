"""Operators that prepare text and embeddings as training data for language models.

The rest of the library does not depend on this subpackage. All its operators follow these conventions:

- A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return, unless an operator documents otherwise. A null text has no words.
- Ids are integers, and rows with the same id are treated as duplicates of one row.
- Operators that add columns overwrite input columns of the same name and pass all others through.
- Intermediate tables are written to `spark.checkpoint.dir`, so results survive executor loss.
"""
