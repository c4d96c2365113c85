"""Text corpus preparation for language-model training: extract, filter, deduplicate, tokenise.

The rest of the library does not depend on this subpackage.
"""
