"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Document operators read the ``doc_id`` and ``text`` columns, and some also read ``lang`` and
``source``. They all follow these conventions:

- Words are delimited by ASCII whitespace. Null text is treated as an empty string.
- Texts are processed in full, regardless of length.
- A document is an (ID, text) pair. Documents are ordered by ID, nulls last; ties between different
  texts with the same ID are broken by a hash. Each operator documents how it treats duplicate rows.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from roamrank.scaling.tasks import register_module_by_value

register_module_by_value(__name__)
