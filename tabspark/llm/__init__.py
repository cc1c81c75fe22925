"""Text corpus preprocessing for language model training.

Unless an operator documents otherwise:

* Null text is treated as empty, and text is never truncated.
* The output has one row per input row. Duplicate rows and null or duplicate keys are allowed.
* Operators that add columns preserve the existing ones, overwriting any that share a name with an output column.
  Operators that take a ``key`` return only that column and their output columns.
* Empty input produces an empty result with the same output schema.
"""
