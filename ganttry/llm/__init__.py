"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. All of its operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 as the replacement character.
- Texts are never truncated, regardless of length.
- An output column overwrites an input column of the same name, unless it is given another name or
  a `prefix`. No other column names are reserved.
- An empty input produces an empty result with the usual schema.
- Words, lines and texts are compared by 64-bit hashes.
"""
