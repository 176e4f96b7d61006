"""Preparing text corpora for language-model training.

Each module holds one operator over tables of documents, pages or URLs; all
take and return DataFrames:

* ``quality``        - measure documents once, judge them under versioned rules.
* ``lines``          - drop lines that other documents hold already.
* ``substrings``     - drop long word sequences that occur earlier in the corpus.
* ``near_duplicates``- link documents whose shingle sets are nearly equal.
* ``benchmarks``     - find documents that leak test items.
* ``licenses``       - find license statements.
* ``urls``           - allow or block URLs by rules and character statistics.
* ``warc``           - write pages to WARC archives and read them back.
* ``token_counts``   - count tokens by field and section.
* ``packing``        - pack tokenized documents into training sequences.
* ``spelling``       - find the regular form of misspelt words.
* ``personal_data``  - find and redact personal data.
* ``collocations``   - mine phrases whose words belong together.

``jobs`` applies them to a folder of tables.
"""
