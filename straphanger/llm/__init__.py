"""Corpus preprocessing for language models: filtering, deduplication, scrubbing and tokenisation.

Unless an operator documents otherwise:

- It returns one row per input row, so empty input produces empty output.
- If it adds columns, it preserves the rest. An added column replaces any input of the same name.
- IDs may be null or duplicated.
- Offsets are zero-based code point positions, and end offsets are exclusive.
"""
