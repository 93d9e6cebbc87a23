"""Operators that turn web pages and raw documents into training data for language models.

A document DataFrame has an integer `doc_id` and a `text` column; mixing also requires `source`. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- A null id or source is treated as a regular value. Ids need not be unique, and every input row is processed.
- Empty input produces an empty result with the usual schema.
- Extra columns never cause name collisions. Operators that return documents pass them through.
"""
