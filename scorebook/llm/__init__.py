"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

A *document table* has an integer ``doc_id`` and a string ``text``. Unless documented otherwise, each operator:

- returns one row per input row, so duplicate rows are preserved and empty input produces empty output;
- treats null text as an empty string and replaces invalid UTF-8 bytes with U+FFFD;
- never truncates text, and needs memory for a few megabytes of text or the longest document, whichever is larger;
- passes other columns through unchanged, but overwrites any column with the same name as an output column.

Nothing else in Scorebook imports this package.
"""
