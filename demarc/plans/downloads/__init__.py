"""Jobs that ingest downloaded pages, workbooks, register files and archives."""
