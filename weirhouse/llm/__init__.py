"""Prepare training text for language models: extract, filter, deduplicate, score and pack.

Nothing else in the library depends on this package.
"""

from weirhouse.session import register_module_by_value

register_module_by_value(__name__)
