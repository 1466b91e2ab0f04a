"""Corpus preprocessing operators for language model training.

Nothing else in the library depends on this subpackage. All operators follow these conventions:

- Document ids are integers and may be null or duplicated. Null ids sort last.
- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- An output column overwrites any input column of the same name. No other name collisions are possible.
- Intermediate results are written to the shared checkpoint directory, so losing an executor only causes
  recomputation. Only the tables that a result depends on are retained.
"""
