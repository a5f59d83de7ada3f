"""Text preparation for LLM training: filtering, deduplication, scoring and tokenization.

| Module | What it does |
| --- | --- |
| ``quality`` | Filters documents by quality rules, applying the most effective rule first |
| ``toxicity`` | Trains and applies a subword toxicity classifier |
| ``language_model`` | Trains and applies a maximum-entropy language model |
| ``simhash`` | Groups near-duplicates and keeps one document per group |
| ``substrings`` | Removes passages that occur more than once |
| ``decontamination`` | Detects benchmark items in documents |
| ``pieces`` | Encodes and decodes text with a SentencePiece model |
| ``chat`` | Expands conversations into one training example per reply |
| ``warc``, ``revisits`` | Read crawl archives and resolve revisit records to their content |
| ``url_filter`` | Filters URLs by rules and by a list of any size |

Documents are DataFrames with ``doc_id`` and ``text`` columns. Ids may be null or duplicated, and
texts are never truncated. A column added by an operator replaces any input column of the same name.
"""
