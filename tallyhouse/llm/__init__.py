"""Jobs that turn a web crawl into training data for language models.

``warc`` and ``capture_index`` archive pages and ``extraction`` extracts their main text. ``quality``, ``simhash``,
``jaccard``, ``decontamination``, ``secret_scan``, ``toxicity`` and ``language_model`` score and clean documents.
``bpe`` and ``token_files`` encode them as token ids, ``alignment`` aligns the output of two tokenizers, and
``whitening`` decorrelates embeddings. ``queries`` binds each job to a directory of corpus tables, and ``commands``
exposes each job on the command line.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Other columns are never read, regardless of name, and
filters pass them through unchanged. Null text is treated as empty, and text is never truncated. Every job
accepts an empty table and returns no rows for it.
"""
