"""Reference SQL (DuckDB) for the document jobs, over views documents and labels."""

LABELLED_DOCUMENTS_SQL = r"""
SELECT d.doc_id AS id, d.text, CAST(l.quality AS DOUBLE) AS label
FROM documents d JOIN labels l ON d.doc_id = l.doc_id
"""
