"""Operators that prepare a document corpus for language-model training.

Every operator takes and returns DataFrames and works on whole tables of documents:
decontamination, packing, token counts, language identification, quality rules, URL
rules, near-duplicate joins, secret scans and two kinds of repeated-text removal.
`buildlens.llm.jobs` applies each of them to a folder of tables.
"""
