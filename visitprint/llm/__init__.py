"""Text corpus preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Documents have the columns `doc_id` and `text`; pages have `page_id`, `url` and `html`. Unless documented otherwise,
operators return one row per input row, including duplicate rows and null or duplicate ids. They treat null text as an
empty string, process text of any length without truncation, and return an empty result for empty input.
Operators that pass their input through nest it unchanged in the struct column `row` to avoid column name collisions.
"""
