"""Text corpus preparation for language model training: extraction, filtering, deduplication and packing."""

from caremart.session import register_pickle_by_value

register_pickle_by_value(__name__)
