"""Text preprocessing for LLM training: deduplication, filtering, privacy, tokenization and web archives.

The rest of the library does not depend on this subpackage.
"""

from farelake.session import pickle_module_by_value

pickle_module_by_value(__name__)
