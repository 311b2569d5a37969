"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with `doc_id` and `text` (some also need `lang` or `source`) and follows these rules:

- Every input row gets one result row. Rows with the same id and text are one document and get the same result.
- A null id, language or source is treated as a regular value. A null text has no words.
- Texts are processed whole. Task memory scales with the longest text, not with the size of the corpus.
- Other columns are never read. If an operator passes them through, its output columns overwrite any of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate results are checkpointed as tables in `spark.checkpoint.dir`, so losing an executor only reruns the
  current step.
"""
