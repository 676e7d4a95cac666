"""Text preprocessing for language model training: extraction, filtering, deduplication, scanning and tokenisation.

Nothing else in loadbay depends on this package. Its operators share these conventions:

- Column names are passed as parameters. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
- Operators that add columns preserve all rows, including duplicates, and overwrite columns with the same names.
- Each text is processed in full, and an empty input produces an empty output.
"""

from loadbay.sources.shipping import register_module_by_value

register_module_by_value(__name__)
