"""Operators that turn web pages and documents into training data for language models.

All operators follow these conventions:

- Input columns are resolved by name: `doc_id` and `text`; `vec_id`, `label` and `embedding`; or `page_id`, `url` and
  `html`. IDs are integers.
- Operators that add columns preserve the existing ones, overwriting any that share a name with an output column.
  Operators that return a report ignore all columns other than their inputs.
- Results are deterministic and independent of partitioning and row order, so tasks are always safe to retry.
"""
